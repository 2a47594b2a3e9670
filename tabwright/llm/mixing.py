"""Mixing sources to target token counts by entropy balancing.

Among all document rates that meet every source's target, entropy balancing takes the one closest
to keeping each document once. Its solution is an exponential tilt: a document of ``x`` mean sizes
gets the rate exp(tilt * x), up to the limit of copies. The tilts solve a convex dual problem by
Newton steps, each one aggregate over the (source, size) counts. Rates become whole copies by
comparing their fractions with a fixed random number per document. Very long documents are decided first, one by one;
then a shift of that comparison per source, found by narrowing bins, and a few single documents bring the taken tokens
to the target.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.tables import read_documents
from tabwright.session import checkpoint_root

MOST_COPIES = 2
NEWTON_STEPS = 60
PRECISION = 1e-5
BINS = 1024
BIN_ROUNDS = 3
FILL_ROUNDS = 4
LONG_SHARE = 0.01


def n_words(text: str):
    return F.coalesce(F.regexp_count(F.col(text), F.lit("\\S+")), F.lit(0)).cast("long")


def _table(spark: SparkSession, rows: Mapping[str | None, tuple], schema: str) -> DataFrame:
    """A broadcastable table with one row per source of the mixture."""
    return F.broadcast(spark.createDataFrame([(s, *values) for s, values in rows.items()], f"of string, {schema}"))


def solve_tilts(sizes: DataFrame, targets: Mapping[str | None, float], most_copies: int) -> dict[str | None, float]:
    """The tilt of each source at which its rates take the target number of tokens.

    ``sizes`` has (source, x, tokens): size in mean sizes, and all tokens of documents of that size.
    The taken tokens rise with the tilt, so each step also narrows a bracket, which Newton's
    next point may not leave.
    """
    spark = sizes.sparkSession
    tilts = dict.fromkeys(targets, 0.0)
    bracket = {s: [-math.inf, math.inf] for s in targets}
    still = {s for s, t in targets.items() if t > 0}
    for _ in range(NEWTON_STEPS):
        if not still:
            break
        now = _table(spark, {s: (tilts[s],) for s in still}, "tilt double")
        rate = F.least(F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(50.0))), F.lit(float(most_copies)))
        rows = (
            sizes.join(now, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("rate", rate)
            .groupBy("of")
            .agg(
                F.sum(F.col("tokens") * F.col("rate")).alias("taken"),
                F.sum(F.when(F.col("rate") < most_copies, F.col("tokens") * F.col("x") * F.col("rate"))).alias("slope"),
            )
            .collect()
        )
        for r in rows:
            s, gap = r["of"], r["taken"] - targets[r["of"]]
            if abs(gap) <= PRECISION * targets[s]:
                still.discard(s)
                continue
            low, high = bracket[s]
            low, high = (low, tilts[s]) if gap > 0 else (tilts[s], high)
            bracket[s] = [low, high]
            step = tilts[s] - gap / r["slope"] if r["slope"] else math.nan
            if not low < step < high:
                step = (low + high) / 2 if math.isfinite(low + high) else 2 * tilts[s] - math.copysign(1, gap)
            tilts[s] = step
    return {s: round(t, 9) for s, t in tilts.items()}


def _decide_long(scored: DataFrame, tokens: Mapping[str | None, int], missing: Mapping[str | None, float]) -> tuple[DataFrame, dict]:
    """(of, long_doc, long_size, decided) for documents with over ``LONG_SHARE`` of their source's tokens, and the tokens
    still missing then. ``decided`` is a score below every shift for an extra copy, and one above all for none.

    From the longest on, a document that fits gets its extra copy if its own score says so, or if the
    shorter ones can't bring all that is missing. There are at most 1 / ``LONG_SHARE`` of them in a source.
    """
    spark, left = scored.sparkSession, dict(missing)
    least = _table(spark, {s: (LONG_SHARE * tokens[s],) for s in missing}, "least double")
    sized = scored.join(least, F.col("source").eqNullSafe(F.col("of")))
    short = sized.where("size <= least").groupBy("source").agg(F.sum("size").alias("tokens")).collect()
    others = {r["source"]: r["tokens"] for r in short}
    rows = sized.where("size > least").groupBy("source", "doc", "size", "score").agg(F.sum("size").alias("tokens")).collect()
    for r in rows:
        others[r["source"]] = others.get(r["source"], 0) + r["tokens"]
    decided = []
    for r in sorted(rows, key=lambda r: (-r["tokens"], r["score"])):
        s = r["source"]
        others[s] -= r["tokens"]
        taken = r["tokens"] <= left[s] and (r["score"] < 0 or left[s] > others[s])
        left[s] -= r["tokens"] if taken else 0
        decided.append((s, r["doc"], r["size"], -2.0 if taken else 2.0))
    schema = scored.select(
        F.col("source").alias("of"), F.col("doc").alias("long_doc"), F.col("size").alias("long_size"), F.col("score").alias("decided")
    ).schema
    return F.broadcast(spark.createDataFrame(decided, schema)), left


def _shifts(rated: DataFrame, missing: Mapping[str | None, float]) -> tuple[dict, dict]:
    """For each source, the score below which documents get an extra copy, and the tokens still missing then.

    ``missing`` has the tokens that the extra copies should bring. Every round looks at the documents within
    one bin of the round before.
    """
    low, left, width = dict.fromkeys(missing, -1.0), dict(missing), 2.0
    for _ in range(BIN_ROUNDS):
        width /= BINS
        bins = (
            rated.join(_table(rated.sparkSession, {s: (v,) for s, v in low.items()}, "low double"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("bin", F.floor((F.col("score") - F.col("low")) / width))
            .where((F.col("bin") >= 0) & (F.col("bin") < BINS))
            .groupBy("source", "bin")
            .agg(F.sum("size").alias("tokens"))
            .groupBy("source")
            .agg(F.sort_array(F.collect_list(F.struct("bin", "tokens"))).alias("bins"))
            .collect()
        )
        for r in bins:
            s, fits = r["source"], 0
            for b in r["bins"]:
                fits = b["bin"]
                if b["tokens"] > left[s]:
                    break
                left[s] -= b["tokens"]
                fits += 1
            low[s] += fits * width
    return low, left


def _is_filler() -> Column:
    return F.col("source").eqNullSafe(F.col("of")) & F.col("doc").eqNullSafe(F.col("filler")) & (F.col("size") == F.col("filler_size"))


def _fill(rated: DataFrame, shifts: Mapping[str | None, float], missing: Mapping[str | None, float]) -> DataFrame:
    """(of, filler, filler_size): single documents that close the last gap of each source, the nearest in size first."""
    spark, left, chosen = rated.sparkSession, dict(missing), []
    ids = rated.select(F.col("source").alias("of"), F.col("doc").alias("filler"), F.col("size").alias("filler_size")).schema
    for _ in range(FILL_ROUNDS):
        now = _table(spark, {s: (shifts[s], left[s]) for s in left}, "shift double, gap double")
        rows = (
            rated.join(now, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("score") >= F.col("shift")) & (F.col("size") < 2 * F.col("gap")))
            .drop("of")
            .join(F.broadcast(spark.createDataFrame(chosen, ids)), _is_filler(), "left_anti")
            .groupBy("source")
            .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")).alias("off"), "size", "doc")).alias("best"))
            .collect()
        )
        for r in rows:
            left[r["source"]] -= r["best"]["size"]
            chosen.append((r["source"], r["best"]["doc"], r["best"]["size"]))
        if not rows:
            break
    return F.broadcast(spark.createDataFrame(chosen, ids))


def mix(
    docs: DataFrame,
    targets: Mapping[str | None, float],
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """(doc, source, size, copies) for every row of ``docs``: how often the mixture takes it.

    ``targets`` names the words to take of each source of the mixture (None: rows without a source); it is the
    caller's list and so small. Documents of other sources get no copies, and neither do null and
    empty texts. A target beyond ``most_copies`` times the source takes every document that often. Rows equal
    in id get equal random numbers, and a second run takes the same copies.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select(
        F.col(id_column).alias("doc"), F.col(source_column).alias("source"), n_words(text_column).alias("size")
    ).checkpoint()
    whole = {r["source"]: r for r in sized.groupBy("source").agg(F.sum("size").alias("tokens"), F.avg("size").alias("mean")).collect() if r["source"] in targets and r["tokens"]}
    goals = {s: float(min(max(targets[s], 0), most_copies * r["tokens"])) for s, r in whole.items()}
    if not goals:
        return sized.withColumn("copies", F.lit(0))
    means = _table(spark, {s: (r["mean"],) for s, r in whole.items()}, "mean double")
    sizes = (
        sized.groupBy("source", "size")
        .agg(F.sum("size").alias("tokens"))
        .join(means, F.col("source").eqNullSafe(F.col("of")))
        .select("source", (F.col("size") / F.col("mean")).alias("x"), "tokens")
        .checkpoint()
    )
    inner = {s: g for s, g in goals.items() if 0 < g < most_copies * whole[s]["tokens"]}
    tilts = solve_tilts(sizes, inner, most_copies)
    fixed = {s: (whole[s]["mean"], tilts.get(s), 0.0 if g == 0 else float(most_copies)) for s, g in goals.items()}
    rate = F.when(F.col("tilt").isNull(), F.col("flat")).otherwise(
        F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(50.0))), F.lit(float(most_copies)))
    )
    random = F.xxhash64("doc", F.lit("mix")) / F.lit(2.0**64) + 0.5
    rated = (
        sized.join(_table(spark, fixed, "mean double, tilt double, flat double"), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("rate", F.when(F.col("size") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(0.0))
        .withColumn("sure", F.floor("rate"))
        .withColumn("score", F.when(F.col("rate") > F.col("sure"), random - (F.col("rate") - F.col("sure"))))
        .select("doc", "source", "size", "sure", "score")
    )
    sure = rated.groupBy("source").agg(F.sum(F.col("size") * F.col("sure")).alias("tokens")).collect()
    missing = {r["source"]: goals[r["source"]] - r["tokens"] for r in sure if r["source"] in inner}
    long, missing = _decide_long(rated.where("score is not null"), {s: r["tokens"] for s, r in whole.items()}, missing)
    same = F.col("source").eqNullSafe(F.col("of")) & F.col("doc").eqNullSafe(F.col("long_doc")) & (F.col("size") == F.col("long_size"))
    rated = rated.join(long, same, "left").select(
        "doc", "source", "size", "sure", F.coalesce("decided", "score").alias("score")
    )
    scored = rated.where("score is not null")
    shifts, missing = _shifts(scored, missing)
    extra = (F.col("score") < F.col("shift")) | F.col("filler_size").isNotNull()
    return (
        rated.join(_table(spark, {s: (v,) for s, v in shifts.items()}, "shift double"), F.col("source").eqNullSafe(F.col("of")), "left")
        .drop("of")
        .join(_fill(scored, shifts, missing), _is_filler() & F.col("score").isNotNull(), "left")
        .select("doc", "source", "size", (F.col("sure") + F.coalesce(extra, F.lit(False)).cast("int")).cast("int").alias("copies"))
    )


def weighted_targets(sizes: Mapping[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Splits ``share`` times all tokens by weight over the sources in code point order, null last.

    No target exceeds ``most`` times its source; what is cut off goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, out, free = share * sum(sizes.values()), {}, list(order)
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most * sizes[s]]
        if not full:
            return {s: out[s] if s in out else unit * weight[s] for s in order}
        for s in full:
            out[s] = most * float(sizes[s])
            rest -= out[s]
        free = [s for s in free if s not in out]
    return out


def corpus_targets(docs: DataFrame, text_column: str = "text", source_column: str = "source") -> tuple[dict, dict]:
    """Each source's words, and its target in a mixture of 150% of the corpus weighted 5, 2, 1 in turn."""
    rows = docs.groupBy(source_column).agg(F.sum(n_words(text_column)).alias("tokens")).collect()
    sizes = {r[0]: r["tokens"] for r in rows}
    return sizes, weighted_targets(sizes, (5, 2, 1), 1.5, MOST_COPIES)


def repeat_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mixture takes it, rows without an id or with a repeated one included."""
    _, targets = corpus_targets(docs, text_column, source_column)
    # Rows equal in id, source and size get equal copies, so these three find each row's number once.
    copies = mix(docs, targets, id_column, text_column, source_column).where("copies > 0").distinct()
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_column).alias("row_doc"),
        F.col(source_column).alias("row_source"),
        n_words(text_column).alias("row_size"),
    )
    same = F.col("row_doc").eqNullSafe(F.col("doc")) & F.col("row_source").eqNullSafe(F.col("source")) & (F.col("row_size") == F.col("size"))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes of every document, beside its source's size and target."""
    docs = read_documents(spark, folder)
    sizes, targets = corpus_targets(docs)
    goals = _table(spark, {s: (sizes[s], targets[s]) for s in sizes}, "source_size long, target double")
    taken = mix(docs, targets)
    return taken.join(goals, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("doc").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )
