"""Judge URLs by rules that allow or block a host and what lies under a path.

A host's labels are reversed (``www.example.net`` becomes ``net.example.www.``), so that a host and
all its subdomains are one interval of sorted keys. URLs and rules are dealt out by ranges of these
keys, a rule to every range that its interval touches, and sorted. One sweep over a range then keeps
a stack of the hosts whose intervals are open; they are nested, and the rules that can fit a URL are
all on the stack.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.tables import read_table

#: Sections of hosts that are not crawled, and the parts of them that are.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Keys looked at for each range, to make the ranges about equally long.
SAMPLED_KEYS = 50


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str) -> tuple[Column, Column]:
    """The lower-case host behind the first ``://`` and the path behind it; both empty without one."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return _lower(host), path


def _key(host: Column | str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class OpenHost:
    """A host whose interval the sweep is in, with its rules by path."""

    def __init__(self, key: str):
        self.key, self.verdicts, self.lengths = key, {}, []

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":
            self.verdicts[path] = verdict
        if len(path) not in self.lengths:
            self.lengths = sorted([*self.lengths, len(path)], reverse=True)

    def longest(self, path: str) -> str | None:
        return next((path[:n] for n in self.lengths if n <= len(path) and path[:n] in self.verdicts), None)


def best_rule(stack: list[OpenHost], path: str) -> tuple[str | None, str | None]:
    """The rule with most characters that fits, and its verdict; of equals the one with the longer host."""
    fits = [(len(h.key) + len(p), len(h.key), h, p) for h in stack if (p := h.longest(path)) is not None]
    if not fits:
        return None, None
    _, _, host, path = max(fits, key=lambda f: f[:2])
    return ".".join(host.key[:-1].split(".")[::-1]) + path, host.verdicts[path]


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range and key, rules ahead of the URLs that they may fit."""
    part, stack = None, []
    for rows in batches:
        found = []
        for at, key, path, verdict in zip(*(rows.column(c).to_pylist() for c in ("part", "key", "path", "verdict")), strict=True):
            if at != part:
                part, stack = at, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                found.append(best_rule(stack, path))
                continue
            if not stack or stack[-1].key != key:
                stack.append(OpenHost(key))
            stack[-1].add(path, verdict)
        urls = rows.filter(rows.column("verdict").is_null()).select(["page_id", "host", "path"])
        for i, name in enumerate(("rule", "verdict")):
            urls = urls.append_column(name, pa.array([f[i] for f in found], pa.string()))
        yield urls


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits the URLs of its host and
    of all subdomains whose path starts with the rule's. The rule with most characters wins, of equally long
    ones that with the longer host; if a rule is given with both verdicts, it blocks. Without a fitting rule the
    verdict is ``otherwise``, or block for a URL without a host (null, empty or without ``://``), which leads
    nowhere. Rules with a null or an empty host are passed over. Repeated rows are judged each; other columns are
    ignored. The rules of one host and those above it are held in memory, all others are not.
    """
    spark = pages.sparkSession
    host, path = host_and_path("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    # the end tells URLs of one host apart, so that a large host is dealt to several ranges
    urls = urls.withColumn("key", F.concat(_key("host"), F.lit(" "), F.hex(F.xxhash64("page_id", "path"))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLED_KEYS * parts / max(1, pages.count()))
    sample = sorted(r.key for r in urls.select("key").sample(share, seed=1).collect())
    cuts = [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(cuts, k)).astype("int32")

    known = rules.where("host <> '' and verdict is not null").select(
        _lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), F.lower("verdict").alias("verdict")
    )
    known = known.withColumn("key", _key("host"))
    last = part_of(F.regexp_replace("key", r"\.$", "/"))  # "/" comes right after "."
    known = known.withColumn("first", part_of("key")).withColumn("last", last).select(
        F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "host", "path", "key", "verdict",
        F.explode(F.sequence("first", "last")).alias("part"),
    )
    dealt = urls.withColumn("verdict", F.lit(None).cast("string")).withColumn("part", part_of("key")).unionByName(known)
    swept = dealt.repartitionById(parts, "part").sortWithinPartitions("part", "key").mapInArrow(
        sweep, f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    )
    missing = F.when(F.col("host") == "", "block").otherwise(otherwise)
    return swept.withColumn("verdict", F.coalesce("verdict", missing))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each of ``pages`` may be used, by the crawl rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, sf_dir, "pages"), rules)
