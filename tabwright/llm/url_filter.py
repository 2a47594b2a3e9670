"""Allowing and blocking URLs by host and path prefix, the longest matching rule deciding.

The rules form a trie: host labels from the right, then path segments from the left. A URL walks it
once, whatever the number of rules. The trie is built from the caller's rule list and goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path) of the crawl's rules.
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Nested nodes. ``hosts`` leads to the next label to the left, ``paths`` to the next segment, and
    ``ends`` holds the rules that end within the next segment, by the text that it must start with."""
    root: dict = {"hosts": {}, "paths": {}, "ends": {}}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")) if host else ():
            node = node["hosts"].setdefault(label, {"hosts": {}, "paths": {}, "ends": {}})
        *whole, start = path.split("/")
        for segment in whole:
            node = node["paths"].setdefault(segment, {"paths": {}, "ends": {}})
        node["ends"][start] = (len(host) + len(path), len(host), host + path, verdict)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """(rule, verdict) of the longest rule, host and path together, that fits; of equals, that with the longer host."""
    best: tuple = (-1, -1, None, None)
    nodes, node = [trie], trie
    for label in reversed(host.split(".")) if host else ():
        node = node["hosts"].get(label)
        if node is None:
            break
        nodes.append(node)
    segments = path.split("/")
    for node in nodes:
        for segment in segments:
            for start, rule in node["ends"].items():
                if segment.startswith(start) and rule > best:
                    best = rule
            node = node["paths"].get(segment)
            if node is None:
                break
    return best[2], best[3]


def url_parts(url: str):
    """Columns (host, path) of a URL: the host lower-cased, both empty without ``://``."""
    rest = F.regexp_extract(F.col(url), "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")


def judge_urls(
    pages: DataFrame, url_column: str, rules: Iterable[tuple[str, str, str]] = CRAWL_RULES, default: str = "allow"
) -> DataFrame:
    """(row, host, path, rule, verdict) for every row of ``pages``; ``row`` is the whole input row.

    A rule fits its host and all subdomains where the path starts with the rule's path. URLs that no rule
    fits get a null rule and the default verdict, as do null URLs and those without a host.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    split = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), *url_parts(url_column))
    matched = split.withColumn("match", match("host", "path"))
    return matched.select(
        "row", "host", "path", "match.rule", F.coalesce("match.verdict", F.lit(default)).alias("verdict")
    )


def filter_pages(pages: DataFrame, url_column: str = "url", **rules) -> DataFrame:
    """The rows of ``pages`` whose URL is allowed."""
    return judge_urls(pages, url_column, **rules).where("verdict = 'allow'").select("row.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and the verdict for every page's URL."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, "url").select("row.page_id", "host", "path", "rule", "verdict")
