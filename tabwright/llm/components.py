"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.session import checkpoint_root


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node in the links (a, b); ``root`` is the smallest node of its component.

    Alternating star contraction: every node hands its larger, then its smaller neighbours to the
    smallest node that it knows, until each hangs on its root. Links never multiply, and each round is
    written to the checkpoint folder, which also ends its lineage.
    """
    checkpoint_root(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        handed = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = handed.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
