"""File sources and sinks: Parquet and header CSV, staged copies and skip-if-built."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.session import path_exists, same_path


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, e.g. ``read_table(spark, d, 'loan_applications')``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Stands in for a quoted empty field while reading, so it stays distinct from an unquoted
# empty field (null); the NUL character does not occur in text data.
_EMPTY_MARK = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema=None,
    na_values: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Header CSV. Without a schema the types are inferred (one extra pass); with one, the
    declared types are used. Quoted fields may hold commas, quotes and, with ``multiline``,
    line breaks. An unquoted empty field is null and a quoted one ("") the empty string.

    ``na_values`` are words that stand for a missing value in a column of any type; case and spaces
    matter. A field that is none of them and doesn't fit the column's declared type fails the read."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_MARK)
    )
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if na_values and declared is not None:
        as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in declared])
        df = reader.schema(as_text).csv(path)
    elif declared is not None:
        df = reader.schema(declared).csv(path)
    else:
        df = reader.option("inferSchema", not na_values).csv(path)
    text = {}
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            c = F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, "").otherwise(F.col(f"`{f.name}`"))
            text[f.name] = F.when(~c.isin(list(na_values)), c) if na_values else c
    df = df.withColumns(text) if text else df
    if not na_values:
        return df
    declared = declared or _narrowest_types(df)
    return df.select(*[_converted(f) for f in declared.fields])


_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?Infinity$|^NaN$"


def fits_type(field: T.StructField) -> Column:
    """Whether a text field can be read as the type; true for null."""
    c = F.col(f"`{field.name}`")
    fits = c.try_cast(field.dataType).isNotNull()
    if isinstance(field.dataType, T.NumericType):
        fits = fits & c.rlike(_NUMBER)
    return c.isNull() | fits


def _converted(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return c
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} is declared {field.dataType.simpleString()} but holds: "), c))
    return F.when(fits_type(field), c.try_cast(field.dataType)).otherwise(wrong).alias(field.name)


def _narrowest_types(df: DataFrame) -> T.StructType:
    """For each text column the first of bigint, double and boolean that all its values fit, else text."""
    kinds = [T.LongType(), T.DoubleType(), T.BooleanType()]
    tries = [[T.StructField(c, kind) for kind in kinds] for c in df.columns]
    checks = [F.bool_and(fits_type(f)).alias(f"{i}_{j}") for i, fields in enumerate(tries) for j, f in enumerate(fields)]
    fit = df.agg(*checks, *[F.count(f"`{c}`").alias(f"{i}_n") for i, c in enumerate(df.columns)]).first()
    first = lambda i: next((f for j, f in enumerate(tries[i]) if fit[f"{i}_n"] and fit[f"{i}_{j}"]), None)
    return T.StructType([first(i) or T.StructField(c, T.StringType()) for i, c in enumerate(df.columns)])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> None:
    """Header CSV that reads back losslessly with ``read_csv``: null is an unquoted empty field
    and the empty string a quoted one; quotes are doubled; separators and line breaks are
    quoted; surrounding white space is kept. Doubles use Spark's shortest round-trip form.
    An existing path is an error unless the caller passes mode='overwrite'. ``compression`` names a codec, such as 'gzip'."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path, compression=compression)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet; ``mode`` is 'overwrite', 'append' or 'errorifexists' (fail when present)."""
    df.write.mode(mode).parquet(path)


def stage_copy(spark: SparkSession, src: str, dst: str, fmt: str = "parquet") -> DataFrame:
    """Reads a dataset and republishes it at a new path (an existing destination, the source
    included, is an error)."""
    if same_path(src, dst):
        raise ValueError("stage_copy needs distinct source and destination paths")
    df = spark.read.parquet(src) if fmt == "parquet" else read_csv(spark, src)
    if fmt == "parquet":
        write_parquet(df, dst)
        return spark.read.parquet(dst)
    write_csv(df, dst)
    return read_csv(spark, dst)


def materialize_if_absent(
    spark: SparkSession, outputs: Mapping[str, str], build: Callable[[], Mapping[str, DataFrame]]
) -> dict[str, DataFrame]:
    """Builds and writes named Parquet outputs unless each is already complete (has its
    ``_SUCCESS`` marker); then reads them back. Complete outputs are never rewritten, and an
    output folder without the marker is reported rather than replaced."""
    complete = {name: path_exists(spark, f"{p.rstrip('/')}/_SUCCESS") for name, p in outputs.items()}
    broken = [p for name, p in outputs.items() if not complete[name] and path_exists(spark, p)]
    if broken:
        raise ValueError(f"incomplete outputs {broken}: remove them or choose another folder")
    if not all(complete.values()):
        built = build()
        for name, path in outputs.items():
            if not complete[name]:
                built[name].write.mode("errorifexists").parquet(path)
    return {name: spark.read.parquet(path) for name, path in outputs.items()}


_VERSIONS = "number long, version string, tables array<string>"


def published_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame] | None:
    """The tables of the version published last in ``folder``; None if there is none."""
    manifest = f"{folder.rstrip('/')}/manifest"
    if not path_exists(spark, manifest):
        return None
    newest = spark.read.schema(_VERSIONS).parquet(manifest).orderBy(F.desc("number"), F.desc("version")).first()
    return newest and {name: spark.read.parquet(f"{folder.rstrip('/')}/{newest['version']}/{name}") for name in newest["tables"]}


def publish_tables(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Writes all tables into a new version folder and then, as one row of the manifest, makes them current together.

    Readers of ``published_tables`` see the old version until that row is there. What a broken run leaves behind is in no
    manifest, so the next run just writes another version. Old versions stay for readers that still use them."""
    root = folder.rstrip("/")
    version = f"version-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        write_parquet(table, f"{root}/{version}/{name}")
    manifest = f"{root}/manifest"
    last = spark.read.schema(_VERSIONS).parquet(manifest).agg(F.max("number")).first()[0] if path_exists(spark, manifest) else None
    row = spark.createDataFrame([((last or 0) + 1, version, list(tables))], _VERSIONS)
    row.coalesce(1).write.mode("append").parquet(manifest)
    return published_tables(spark, root)


def rebalance(df: DataFrame, n: int | None = None) -> DataFrame:
    """Round-robin repartition to n partitions (default: the session's parallelism)."""
    return df.repartition(n or df.sparkSession.sparkContext.defaultParallelism)


def partition_sizes(df: DataFrame) -> DataFrame:
    """(partition, rows) per partition, computed on the executors."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count("*").alias("rows"))
