"""URL rules by a sort-merge join of points with intervals.

With the labels of a host in reverse order and the path behind them, all URLs
under one host and path prefix lie side by side: a rule is an interval of keys.
Rules and URLs are dealt out by ranges of keys, sorted, and swept once. A stack
holds the rules around the present key, the innermost on top; it is never
deeper than the key is long. A rule also holds for subdomains, so a URL is
looked up under each parent of its host.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_KEYS = 5000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block the URLs of a host and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in small letters; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark, rules: Sequence[UrlRule]) -> DataFrame:
    """Rules as a table of (verdict, host, path)."""
    return spark.createDataFrame([(r.verdict, r.host, r.path) for r in rules], "verdict string, host string, path string")


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _bounds(keys: DataFrame, parts: int) -> list[tuple[str, int]]:
    """Keys that part all keys into even ranges, from a sample of SAMPLE_KEYS; ties are parted by ``salt``."""
    sample = keys.select("key", "salt", F.xxhash64("key", "salt").alias("draw")).orderBy("draw").limit(SAMPLE_KEYS)
    found = sorted((row.key, row.salt) for row in sample.collect())
    return sorted({found[len(found) * i // parts] for i in range(1, parts)}) if found else []


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each distinct (host, path) of ``urls`` that any rule fits.

    Returns host, path, verdict, rule_host and rule_path. Of equally long
    rules, the one with the longer host wins. A rule given twice counts once;
    one given with both verdicts blocks.
    """
    labels = F.reverse(F.split("host", r"\."))
    distinct = urls.select("host", "path").where(F.col("host") != "").distinct()
    parents = distinct.select(
        "host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.slice(labels, F.lit(1), n))).alias("parent")
    )
    points = parents.select(
        _key(F.col("parent"), F.col("path")).alias("key"), F.xxhash64("host", "path").alias("salt"), "host", "path", F.lit("").alias("verdict")
    )
    known = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    intervals = known.select(_key(labels, F.col("path")).alias("key"), F.lit(0).cast("long").alias("salt"), "host", "path", "verdict")
    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _bounds(points, parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A point goes to the range it lies in, a rule to every range that its interval touches."""
        for batch in batches:
            rows, ranges = [], []
            for i, (key, salt, verdict) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("key", "salt", "verdict")])):
                if verdict:
                    touched = range(bisect_right(bounds, (key, -(2**63))), bisect_right(bounds, (key + chr(0x10FFFF), 0)) + 1)
                else:
                    touched = [bisect_right(bounds, (key, salt))]
                rows += [i] * len(touched)
                ranges += touched
            dealt = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), *dealt.columns], ["range", *dealt.schema.names])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around: list[tuple[str, str, str, str]] = []
        present = None
        for batch in batches:
            found = []
            for part, key, host, path, verdict in zip(*[batch.column(c).to_pylist() for c in ("range", "key", "host", "path", "verdict")]):
                if part != present:
                    present, around = part, []
                while around and not key.startswith(around[-1][0]):
                    around.pop()
                if verdict:
                    around.append((key, verdict, host, path))
                elif around:
                    found.append((host, path, *around[-1][1:]))
            columns = list(zip(*found)) or [[]] * 5
            names = ["host", "path", "verdict", "rule_host", "rule_path"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names)

    fields = "key string, salt long, host string, path string, verdict string"
    dealt = points.union(intervals).mapInArrow(deal, f"range int, {fields}")
    swept = (
        dealt.repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("range", "key", F.desc("verdict"))
        .mapInArrow(sweep, "host string, path string, verdict string, rule_host string, rule_path string")
    )
    length = F.length("rule_host") + F.length("rule_path")
    best = F.max_by(F.struct("verdict", "rule_host", "rule_path"), F.struct(length, F.length("rule_host")))
    return swept.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*")


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Host, path, rule and verdict of every page: one row per row of ``pages`` (page_id, url).

    ``rule`` is the host and path of the longest rule that fits, else null, and
    the verdict is then ``otherwise``. A null url, or one without ``://``, has
    an empty host and path, which no rule fits.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return urls.join(match_rules(urls, rules), ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.concat("rule_host", "rule_path").alias("rule"),
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"),
    )
