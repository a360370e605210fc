"""Near-duplicate documents by word shingles and SetSketch registers.

1. Each text becomes its set of distinct word shingles (64-bit hashes). Documents with
   the same set form one class; only one set per class goes on.
2. A set is summarised by SetSketch registers: each register holds the truncated,
   exponentially spaced minimum of one hash function over the set. Equal registers are
   likelier the more two sets overlap. Registers are banded: seven of them, and the
   band's number, make one 64-bit key. Sets that share a key are candidates.
3. Candidates that hang together form a family. A family's texts meet in one task, or,
   when it is large, in one task for each pair of its blocks. There the registers give a
   likelihood for the similarity; pairs that can reach the threshold are confirmed on
   the full shingle sets. Pairs already known to hang together are skipped, so a large
   group of near copies costs about one comparison per member, and no pair is written.

With 64 bands of 7 registers, a pair at similarity 0.8 shares no key with a probability
of about 3e-7.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.exact import text_sha256
from storefold.llm.tables import read_table, written
from storefold.operators.graph import connected_components

BANDS, ROWS = 64, 7
REGISTERS = BANDS * ROWS
#: Ratio of the spacing of register values, and what keeps them positive.
BASE, SHIFT = 1.1, 33
#: A candidate is dropped when its registers are less likely at the threshold than at
#: their best fit by this natural logarithm; a true link is lost about once in a million.
LOG_ODDS = 14.0
BLOCK_ROWS, BLOCK_BYTES = 2000, 16_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_random = np.random.default_rng(7)
_MIX = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_FACTORS = (_random.integers(1, 2**31, REGISTERS, dtype=np.uint32) * 2 + 1).astype(np.uint32)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; A-Z count as a-z.

    Words are separated by ASCII white space. A text of fewer words is one shingle, a
    text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = min(words, len(found))
    total = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        total += h[i : len(h) - n + 1 + i] * _MIX[i]
        total ^= total >> np.uint64(29)
    return np.unique(total * _MIX[-1])


def _digest(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers (one byte each) of a non-empty set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    work = np.empty((64, REGISTERS), np.uint32)
    for part in range(0, len(x), 64):
        some = x[part : part + 64, None]
        hashes = np.multiply(some, _FACTORS, out=work[: len(some)])
        np.minimum(low, hashes.min(0), out=low)
    # -log(1 - u) turns a uniform minimum into an exponential one
    smallest = -np.log1p(-(low + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(smallest) / math.log(BASE)) + SHIFT, 0, 255).astype(np.uint8)


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.zeros((BANDS, 8), np.uint8)
    keys[:, :ROWS] = values.reshape(BANDS, ROWS)
    keys[:, ROWS] = np.arange(BANDS)
    return keys.reshape(-1).view("<i8")


def _can_reach(mine: np.ndarray, others: np.ndarray, n: int, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which of ``others`` may reach the threshold, judged by the registers' joint likelihood."""
    above, below = (mine > others).mean(1), (mine < others).mean(1)
    equal = 1 - above - below
    u = n / (n + sizes)
    v = 1 - u

    def share(x):  # of registers where one set's value is above the other's
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)

    up, down = share(u - v * threshold), share(v - u * threshold)
    same = 1 - up - down
    gap = sum(a * np.log(np.maximum(a, 1e-12) / b) for a, b in ((above, up), (below, down), (equal, same)))
    return (equal >= same) | (REGISTERS * gap <= LOG_ODDS)


def _link(sets: list[np.ndarray], keys: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """A label per set, equal for sets that links join. If there are two sides, only sets of different sides are compared."""
    sizes = np.array([len(x) for x in sets])
    values = keys.view(np.uint8).reshape(len(sets), BANDS, 8)[:, :, :ROWS].reshape(len(sets), -1)
    label = np.arange(len(sets))
    two_sides = side.min() != side.max()
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        open_ = (label[rest] != label[i]) & (100 * small >= percent * large)
        if two_sides:
            open_ &= side[rest] != side[i]
        found = np.flatnonzero(open_) + i + 1
        found = found[(keys[found] == keys[i]).any(1)]
        if len(found):
            found = found[_can_reach(values[i], values[found], sizes[i], sizes[found], percent / 100)]
        if not len(found):
            continue
        joined = np.concatenate([sets[j] for j in found])
        at = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
        common = np.add.reduceat((sets[i][at] == joined).astype(np.int64), np.r_[0, np.cumsum(sizes[found])[:-1]])
        linked = found[100 * common >= percent * (sizes[i] + sizes[found] - common)]
        if len(linked):
            label[np.isin(label, label[linked])] = label[i]
    return label


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_sha256``.

    Documents are linked when ``100 * common >= percent * union`` holds for their shingle
    sets. ``component_id`` is the smallest ``doc_id`` that links reach, ``kept`` marks the
    row that carries it. Null and empty texts have no shingles and stay alone. Repeated
    rows are equal sets, so they share a component; rows that repeat a kept ``doc_id`` and text
    are all kept, but of different texts in a component only one is. A row without ``doc_id`` is kept
    only if no row of its component has one.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for all_rows in batches:
            for at in range(0, len(all_rows), 500):
                rows = all_rows.iloc[at : at + 500]
                sets = [shingle_set(x, words) for x in rows.text]
                yield pd.DataFrame(
                    {
                        "doc_id": rows.doc_id.array,
                        "text_sha256": rows.text_sha256.array,
                        "n_shingles": [len(x) for x in sets],
                        "set_id": [_digest(x) for x in sets],
                        "n_bytes": [len(x or "") for x in rows.text],
                        "keys": [band_keys(registers(x)) if len(x) else None for x in sets],
                    }
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = written(
        docs.select("doc_id", "text", text_sha256().alias("text_sha256")).mapInPandas(
            sketch, f"doc_id {id_type}, text_sha256 string, n_shingles long, set_id binary, n_bytes long, keys array<long>"
        ),
        "sketches",
    )
    # the smallest id comes first, a missing one last
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha256")
    sets = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min(row).alias("first"), F.max("n_bytes").alias("n_bytes"), F.first("keys").alias("keys")
    )
    classes = written(sets, "shingle-classes")

    # candidates: every set points to the first set of each band key that it shares, and
    # hangs on the first of these leaders; what remains to be joined up are the leaders
    banded = classes.select("set_id", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    pointers = banded.join(shared, "key").groupBy("set_id").agg(F.collect_set("leader").alias("leaders"))
    pointers = written(pointers.withColumn("root", F.array_min("leaders")), "candidates")
    bridges = written(
        pointers.select("root", "leaders").distinct().select(F.col("root").alias("record_id"), F.explode("leaders").alias("key")).distinct(),
        "leaders",
    )
    family = pointers.select("set_id", F.col("root").alias("record_id")).join(
        connected_components(bridges.select("record_id"), bridges), "record_id"
    ).select("set_id", F.col("component_id").alias("family"))
    members = family.join(classes, "set_id")
    blocks = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("n_blocks")
    )
    small = F.col("n_blocks") == 1
    placed = written(
        members.join(blocks, "family").select(
            "set_id",
            "first",
            "family",
            "keys",
            "n_blocks",
            F.pmod(F.xxhash64("set_id"), "n_blocks").cast("int").alias("block"),
        ),
        "families",
    )
    n_groups = max(1, placed.count() // (BLOCK_ROWS // 4))
    texts = docs.select(F.col("doc_id").alias("id"), "text", text_sha256().alias("sha256")).join(
        placed, F.col("id").eqNullSafe(F.col("first.doc_id")) & (F.col("sha256") == F.col("first.text_sha256"))
    )
    # each pair of blocks meets once; small families share a task
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "set_id",
        "text",
        "keys",
        "family",
        "block",
        F.when(small, F.pmod(F.xxhash64("family"), F.lit(n_groups))).otherwise(F.xxhash64("family")).alias("group"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        small.alias("whole"),
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, one in rows.groupby("family", sort=False):
            sets = [shingle_set(x, words) for x in one.text]
            own = list({x: i for i, x in enumerate(one.set_id)}.values())  # a row may be repeated
            if len(own) > 1:
                one = one.iloc[own]
                label = _link([sets[i] for i in own], np.stack(one["keys"].to_numpy()), one.block.to_numpy(), percent)
                ids = one.set_id.to_numpy()
                out.append(pd.DataFrame({"record_id": ids, "key": ids[label]})[np.bincount(label)[label] > 1])
        return pd.concat(out) if out else pd.DataFrame({"record_id": [], "key": []})

    links = written(
        pairs.groupBy("group", "low", "high", "whole").applyInPandas(link, "record_id binary, key binary"), "links"
    )
    joined = connected_components(links.select("record_id"), links).join(
        classes.select(F.col("set_id").alias("record_id"), "first"), "record_id"
    )
    smallest = joined.groupBy("component_id").agg(F.min("first").alias("smallest"))
    component = joined.join(smallest, "component_id").select(F.col("record_id").alias("set_id"), "smallest")
    found = written(
        classes.join(component, "set_id", "left").select(
            "set_id", F.coalesce("smallest", "first").alias("stays")
        ),
        "components",
    )
    alone = sketches.where("set_id is null").withColumn("stays", row)
    result = sketches.where("set_id is not null").join(found, "set_id").unionByName(alone, allowMissingColumns=True)
    return result.select(
        "doc_id",
        "n_shingles",
        F.col("stays.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("text_sha256") == F.col("stays.text_sha256"))).alias("kept"),
        "text_sha256",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by four-word shingles at similarity 0.8."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=4).drop("text_sha256")
