"""Building-permit clean-up: numbered rows, sparse columns dropped, missing costs filled by
the permit type's median, and the profiles used to choose that statistic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.clean import fill_group_median, with_group_median
from tabwright.operators.columns import drop_missing_rows, set_key
from tabwright.operators.indexing import add_row_index
from tabwright.operators.profile import missing_diff
from tabwright.operators.quantiles import attach, exact_quantiles
from tabwright.operators.windows import ranked_top
from tabwright.session import scratch_path
from tabwright.sources.files import read_table, write_csv

PERMITS = "building_permits"
NEAR_EMPTY = "street_number_suffix"
SPARSE = ["unit_suffix", "voluntary_soft_story_retrofit", "tidf_compliance", "site_permit", "structural_notification"]


def clean_permits(permits: DataFrame) -> DataFrame:
    """Row index by record_id (taken before any row is dropped), the near-empty column and
    rows without a zip code dropped, missing cost filled by the permit type's exact median,
    the sparse columns dropped."""
    indexed = add_row_index(permits, ["record_id"], name="index")
    df = drop_missing_rows(indexed.drop(NEAR_EMPTY), ["zipcode"])
    df = fill_group_median(df, "estimated_cost", ["permit_type_definition"])
    return set_key(df.drop(*SPARSE), "index")


def cost_profile(permits: DataFrame, by: list[str], with_nulls: bool = True) -> DataFrame:
    """Per group: non-null cost count, (null count), mean, exact median, mean minus median."""
    base = permits.where(F.col("zipcode").isNotNull())
    for c in by[1:]:
        base = base.where(F.col(c).isNotNull())
    agg = base.groupBy(*by).agg(
        F.count("estimated_cost").alias("cost_count"),
        F.count_if(F.col("estimated_cost").isNull()).alias("cost_nulls"),
        F.avg("estimated_cost").alias("cost_mean"),
    )
    med = exact_quantiles(base, ["estimated_cost"], {"cost_median": 0.5}, by=by).select(*by, "cost_median")
    out = attach(agg, med, by, "left").withColumn("mean_minus_median", F.col("cost_mean") - F.col("cost_median"))
    cols = [*by, F.col("cost_count").cast("long")]
    if with_nulls:
        cols.append(F.col("cost_nulls").cast("long"))
    return out.select(*cols, "cost_mean", "cost_median", "mean_minus_median")


def permit_cost_profile(permits: DataFrame) -> DataFrame:
    return cost_profile(permits, ["permit_type_definition"])


def permit_cost_profile_by_construction(permits: DataFrame) -> DataFrame:
    return cost_profile(permits, ["permit_type_definition", "existing_construction_type_description"], with_nulls=False)


def permit_missing_diff(permits: DataFrame) -> DataFrame:
    return missing_diff(permits, clean_permits(permits))


def latest_permits(permits: DataFrame, n: int = 3) -> DataFrame:
    """The n permits with the highest record id, numbered 1..n in ascending record id."""
    top = permits.orderBy(F.col("record_id").desc()).limit(n)
    return ranked_top(top, [F.col("record_id").asc()], n, rank="position").select(
        "position", "record_id", "permit_number", "permit_type_definition", "estimated_cost"
    )


# ---- (spark, base_dir) entry points -------------------------------------------------------

def read_permits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PERMITS)


def clean_permits_job(spark: SparkSession, base_dir: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Reads the raw permits, cleans them and publishes them as header CSV with the index."""
    cleaned = clean_permits(read_permits(spark, base_dir))
    write_csv(cleaned, out_path, mode)
    return cleaned


def clean_permits_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_permits_job(spark, base_dir, scratch_path(spark, "clean-permits-csv"))


def permit_cost_profile_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return permit_cost_profile(read_permits(spark, base_dir))


def permit_cost_profile_by_construction_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return permit_cost_profile_by_construction(read_permits(spark, base_dir))


def permit_missing_diff_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return permit_missing_diff(read_permits(spark, base_dir))


def latest_permits_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_permits(read_permits(spark, base_dir))


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------

PERMIT_COST_PROFILE_SQL = """
SELECT permit_type_definition, count(estimated_cost) AS cost_count, count(*) - count(estimated_cost) AS cost_nulls,
       avg(estimated_cost) AS cost_mean, quantile_cont(estimated_cost, 0.5) AS cost_median,
       avg(estimated_cost) - quantile_cont(estimated_cost, 0.5) AS mean_minus_median
FROM building_permits WHERE zipcode IS NOT NULL GROUP BY 1"""

PERMIT_COST_PROFILE_BY_CONSTRUCTION_SQL = """
SELECT permit_type_definition, existing_construction_type_description, count(estimated_cost) AS cost_count,
       avg(estimated_cost) AS cost_mean, quantile_cont(estimated_cost, 0.5) AS cost_median,
       avg(estimated_cost) - quantile_cont(estimated_cost, 0.5) AS mean_minus_median
FROM building_permits WHERE zipcode IS NOT NULL AND existing_construction_type_description IS NOT NULL GROUP BY 1, 2"""

LATEST_PERMITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS position, record_id, permit_number,
       permit_type_definition, estimated_cost
FROM (SELECT * FROM building_permits ORDER BY record_id DESC LIMIT 3)"""

CLEAN_PERMITS_SQL = """
WITH i AS (SELECT row_number() OVER (ORDER BY record_id) - 1 AS "index", * FROM building_permits),
k AS (SELECT * FROM i WHERE zipcode IS NOT NULL),
m AS (SELECT permit_type_definition, quantile_cont(estimated_cost, 0.5) AS med FROM k GROUP BY 1)
SELECT "index", permit_number, permit_type, k.permit_type_definition, permit_creation_date, block, lot, street_number,
       street_name, street_suffix, unit, description, current_status, current_status_date, filed_date, issued_date,
       completed_date, number_of_existing_stories, coalesce(estimated_cost, m.med) AS estimated_cost, revised_cost,
       existing_use, existing_construction_type_description, supervisor_district, neighborhoods_analysis_boundaries,
       zipcode, location, record_id
FROM k LEFT JOIN m ON k.permit_type_definition IS NOT DISTINCT FROM m.permit_type_definition"""

# Columns of the raw permit table in stored order, and those the clean-up keeps.
PERMIT_COLUMNS = [
    "permit_number", "permit_type", "permit_type_definition", "permit_creation_date", "block", "lot",
    "street_number", "street_number_suffix", "street_name", "street_suffix", "unit", "unit_suffix", "description",
    "current_status", "current_status_date", "filed_date", "issued_date", "completed_date", "structural_notification",
    "number_of_existing_stories", "voluntary_soft_story_retrofit", "estimated_cost", "revised_cost", "existing_use",
    "existing_construction_type_description", "site_permit", "supervisor_district", "neighborhoods_analysis_boundaries",
    "zipcode", "location", "tidf_compliance", "record_id",
]
_DROPPED = {NEAR_EMPTY, *SPARSE}

PERMIT_MISSING_DIFF_SQL = "WITH clean AS (" + CLEAN_PERMITS_SQL.replace("\n", "\n  ") + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, "
    f"round_even(100.0 * (SELECT count(*) FROM building_permits WHERE {c} IS NULL) / (SELECT count(*) FROM building_permits), 2)::DOUBLE AS old_pct, "
    + ("CAST(NULL AS DOUBLE) AS new_pct" if c in _DROPPED else
       f"round_even(100.0 * (SELECT count(*) FROM clean WHERE {c} IS NULL) / (SELECT count(*) FROM clean), 2)::DOUBLE AS new_pct")
    for i, c in enumerate(PERMIT_COLUMNS)
)


# The permit columns whose value counts guide the clean-up.
PERMIT_CATEGORY_COLUMNS = ["permit_type_definition", "existing_construction_type_description", "neighborhoods_analysis_boundaries"]


def permit_value_counts(permits: DataFrame) -> DataFrame:
    """(column_name, value, count) of the non-missing values of the permit category columns,
    from one unpivot and one map-side combined aggregate."""
    from tabwright.operators.profile import value_frequencies

    return value_frequencies(permits, PERMIT_CATEGORY_COLUMNS).withColumnRenamed("n", "count")


def permit_value_counts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return permit_value_counts(read_permits(spark, base_dir))


PERMIT_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM building_permits WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in PERMIT_CATEGORY_COLUMNS
)


def permit_type_cost_median(permits: DataFrame) -> DataFrame:
    """Each permit with a zip code beside the median cost of its type: the value that fills a
    missing cost, and the yardstick for an unusual one."""
    kept = drop_missing_rows(permits, ["zipcode"]).select("record_id", "permit_type_definition", "estimated_cost")
    return with_group_median(kept, "estimated_cost", ["permit_type_definition"], "type_median_cost")


def permit_type_cost_median_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return permit_type_cost_median(read_permits(spark, base_dir))


PERMIT_TYPE_COST_MEDIAN_SQL = """
WITH k AS (SELECT record_id, permit_type_definition, estimated_cost FROM building_permits WHERE zipcode IS NOT NULL),
m AS (SELECT permit_type_definition AS t, quantile_cont(estimated_cost, 0.5) AS type_median_cost FROM k GROUP BY 1)
SELECT k.*, type_median_cost FROM k LEFT JOIN m ON permit_type_definition IS NOT DISTINCT FROM t"""


ENDING = ["withdrawn", "cancelled", "expired"]


def permit_backlog_by_month(permits: DataFrame) -> DataFrame:
    """(permit_type_definition, month, filed, closed, pending, median_wait_days) for each type and month in which permits of that
    type were filed or closed; ``pending`` is what was filed by the month's end and not yet closed.

    A permit closes when it is issued, or else when its status became a final one; a closing date before the filing date counts
    as the filing date. The wait is the exact median until issue. Permits without a readable filing date are left out."""
    day = lambda c: F.try_to_date(c, "MM/dd/yyyy")
    ended = F.when(F.col("current_status").isin(ENDING), day("current_status_date"))
    kind = "permit_type_definition"
    dated = permits.select(
        kind, day("filed_date").alias("filed"), day("issued_date").isNotNull().alias("issued"), F.coalesce(day("issued_date"), ended).alias("closed")
    ).where(F.col("filed").isNotNull())
    dated = dated.withColumn("closed", F.when(F.col("closed").isNotNull(), F.greatest("filed", "closed")))

    month = lambda c: F.trunc(c, "month").alias("month")
    steps = F.array(F.struct(month("filed"), F.lit(1).alias("filed"), F.lit(0).alias("closed")),
                    F.struct(month("closed"), F.lit(0).alias("filed"), F.lit(1).alias("closed")))
    months = dated.select(kind, F.inline(steps)).where(F.col("month").isNotNull()).groupBy(kind, "month").agg(
        F.sum("filed").alias("filed"), F.sum("closed").alias("closed")
    )
    so_far = Window.partitionBy(kind).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = months.withColumn("pending", F.sum(F.col("filed") - F.col("closed")).over(so_far))
    waits = dated.where("issued").select(kind, month("closed"), F.datediff("closed", "filed").alias("wait"))
    median = exact_quantiles(waits, ["wait"], {"median_wait_days": 0.5}, by=[kind, "month"]).drop("column_name", "n")
    return attach(months, median, [kind, "month"], "left")


def permit_backlog_by_month_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return permit_backlog_by_month(read_permits(spark, base_dir))


PERMIT_BACKLOG_BY_MONTH_SQL = """
WITH read AS (
  SELECT permit_type_definition AS kind, CAST(try_strptime(filed_date, '%m/%d/%Y') AS DATE) AS filed,
    CAST(try_strptime(issued_date, '%m/%d/%Y') AS DATE) AS issued,
    CASE WHEN current_status IN ('withdrawn', 'cancelled', 'expired') THEN CAST(try_strptime(current_status_date, '%m/%d/%Y') AS DATE) END AS ended
  FROM building_permits),
p AS (SELECT *, CASE WHEN coalesce(issued, ended) IS NOT NULL THEN greatest(filed, coalesce(issued, ended)) END AS closed FROM read WHERE filed IS NOT NULL),
months AS (SELECT DISTINCT kind, date_trunc('month', unnest([filed, closed])) AS month FROM p)
SELECT m.kind AS permit_type_definition, CAST(month AS DATE) AS month, count(*) FILTER (date_trunc('month', filed) = month) AS filed,
  count(*) FILTER (date_trunc('month', closed) = month) AS closed,
  count(*) FILTER (date_trunc('month', filed) <= month AND (closed IS NULL OR date_trunc('month', closed) > month)) AS pending,
  median(closed - filed) FILTER (issued IS NOT NULL AND date_trunc('month', closed) = month) AS median_wait_days
FROM months m JOIN p ON p.kind IS NOT DISTINCT FROM m.kind WHERE month IS NOT NULL GROUP BY 1, 2"""
