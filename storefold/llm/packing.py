"""Best-fit packing of tokenised documents into training sequences of fixed length.

Which lengths share a sequence depends only on how many pieces there are of each length,
so the search runs on that histogram, which has at most one entry per token of a sequence.
It is bin completion: take the largest piece left, enumerate the fillings for the rest of
its sequence that no other filling dominates, and apply one to as many sequences as the
counts allow. A first best-fit pass gives the incumbent; branch and bound improves it, over
a few good fillings and then over all of them, until it meets a lower bound or the node budget ends. The resulting layout says which
n-th piece of a length goes where; the pieces number themselves in parallel.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import struct
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers.pre_tokenizers import ByteLevel

from storefold.llm.tables import read_table, written

Filling = tuple[tuple[int, int], ...]  # (length, copies), largest first

#: How a byte-level BPE of this kind splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONE_SPACE = re.compile(r" \s")
#: Words whose ids a worker remembers, and as many that it used before them.
MEMORY_WORDS = 100_000


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of a space and the word behind it.

    Gives the ids that the tokenizers library gives for the same vocabulary, several times faster
    on texts whose words recur.
    """

    def __init__(self, model: str):
        model = json.loads(model)
        printable = set(ByteLevel.alphabet())
        others = itertools.count(256)
        byte = {chr(b) if chr(b) in printable else chr(next(others)): b for b in range(256)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.older: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        ids = self.bpe.encode(text, allowed_special="all")
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.older.get(word) or self.plain(" " + word)
        return ids

    def forget(self) -> None:
        self.older = {}
        self.clear()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``. A space belongs to the word behind it, unless white space follows."""
        if len(self) > MEMORY_WORDS:
            self.older = dict(self)
            self.clear()
        first, *words = text.split(" ")
        if "" in words or LONE_SPACE.search(text):
            joined = [first]
            for w in words:
                if w and not w[0].isspace():
                    joined.append(w)
                else:
                    joined[-1] += " " + w
            first, *words = joined
        return self.plain(first) + b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_ids(model: str) -> WordIds:
    """One encoder for all tasks of a worker."""
    return WordIds(model)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Tokenise texts and cut those longer than a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers). A document is its text's ids
    and then ``separator``; null counts as empty. A document of more than ``capacity`` ids
    is cut so that only its first piece may be shorter. ``tokenizer_path`` names a
    byte-level BPE in the JSON format of the tokenizers library. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # as large as the vocabulary
    end = np.array([separator], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(model.value)
        for all_rows in batches:
            for at in range(0, len(all_rows), 500):
                rows = all_rows.slice(at, 500)
                out = []
                for row, text in enumerate(rows.column("text").to_pylist()):
                    ids = words.encode(text or "") + end
                    n = len(ids) // 4
                    stops = range(n % capacity or capacity, n + 1, capacity) if n > capacity else (n,)
                    start = 0
                    for piece, stop in enumerate(stops):
                        out.append((row, piece, start, stop - start, ids[4 * start : 4 * stop]))
                        start = stop
                row, piece, start, length, ids = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )
        words.forget()  # the worker lives on for other tasks

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound on the sequences that the pieces need, by size classes around each small length."""
    best = 0
    n, total = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        n[length], total[length] = count, count * length
    n, total = np.r_[0, np.cumsum(n)], np.r_[0, np.cumsum(total)]
    half = capacity // 2
    for k in range(half + 1):
        alone = n[-1] - n[capacity - k + 1]
        large = n[capacity - k + 1] - n[half + 1]
        spare = large * capacity - (total[capacity - k + 1] - total[half + 1])
        small = total[half + 1] - total[k]
        best = max(best, int(alone + large + max(0, -(-(small - spare) // capacity))))
    return best


def fillings(lengths: list[int], counts: dict[int, int], room: int, width: int) -> list[tuple[int, Filling]]:
    """(waste, filling) pairs for ``room``: undominated ones, least waste first.

    Each filling starts with another length and goes on with the largest piece that still fits,
    so no piece can be added. It is dominated, and left out, if a larger piece at
    hand could take the place of one of its own. ``lengths`` are the sorted keys of ``counts``.
    """
    found = []
    exact = 0
    for first in reversed(lengths[: bisect_right(lengths, room)]):
        used, left, size = {}, room, first
        while size:
            used[size] = min(counts[size], left // size)
            left -= used[size] * size
            at = bisect_right(lengths, min(left, size - 1))
            size = lengths[at - 1] if at else 0
        larger = (lengths[i : i + 1] for i in (bisect_right(lengths, s) for s in used))
        if left and any(x and x[0] - s <= left and counts[x[0]] > used.get(x[0], 0) for s, x in zip(used, larger, strict=True)):
            continue
        found.append((left, tuple(used.items())))
        exact += not left
        if exact == width:
            break
    return sorted(found, key=lambda f: f[0])[:width] or [(room, ())]


def best_layout(histogram: dict[int, int], capacity: int, max_nodes: int = 20_000, width: int = 3) -> list[tuple[int, Filling]]:
    """(number of sequences, their filling) pairs that hold every piece of the histogram.

    Depth-first branch and bound over the fillings around the largest piece left. A branch
    ends when its waste alone rules out fewer sequences than the incumbent's. The
    search stops at the lower bound or after ``max_nodes`` fillings, but never before it has a
    whole layout.
    """
    counts = {k: v for k, v in histogram.items() if v}
    lengths = sorted(counts)
    total = sum(k * v for k, v in counts.items())
    enough = least_sequences(counts, capacity)
    best, best_n = [], None
    path: list[tuple[int, int, Filling, list]] = []  # sequences, waste in each, filling, other fillings
    n = waste = nodes = 0

    def change(filling: Filling, times: int) -> None:
        for size, copies in filling:
            left = counts.get(size, 0) + times * copies
            if left and size not in counts:
                insort(lengths, size)
            elif not left:
                lengths.remove(size)
                del counts[size]
            if left:
                counts[size] = left

    while True:
        hopeless = best_n is not None and total + waste > (best_n - 1) * capacity
        if counts and not hopeless:
            largest = lengths[-1]
            change(((largest, 1),), -1)
            options = fillings(lengths, counts, capacity - largest, width)
            change(((largest, 1),), 1)
            options = [(w, ((largest, 1 + dict(f).get(largest, 0)), *(x for x in f if x[0] != largest))) for w, f in options]
        else:
            if not counts and (best_n is None or n < best_n):
                best, best_n = [(times, filling) for times, _, filling, _ in path], n
            options = []
            while path and not options:
                times, lost, filling, options = path.pop()
                change(filling, times)
                n, waste = n - times, waste - times * lost
        if best_n is not None and (best_n <= enough or nodes >= max_nodes or not options):
            return best
        if not options:
            return []
        lost, filling = options[0]
        times = min(counts[size] // copies for size, copies in filling)
        change(filling, -times)
        path.append((times, lost, filling, options[1:]))
        n, waste, nodes = n + times, waste + times * lost, nodes + 1


def undominated(counts: dict[int, int], lengths: list[int], room: int, spare: int, budget: Iterator[int]) -> Iterator[tuple[int, Filling]]:
    """Every undominated filling for ``room`` that wastes at most ``spare``, as (waste, filling), large pieces first.

    A filling is dominated if another piece at hand still fits, or could take the place of a smaller one.
    ``lengths`` are in falling order. ``counts`` may change between two fillings if it is put back before the next
    is asked for. Each step takes one item of ``budget``; the fillings end with it.
    """

    def dominated(left: int, used: dict[int, int]) -> bool:
        return any(counts[x] > used.get(x, 0) and any(s < x <= s + left for s in (0, *used)) for x in lengths)

    def extend(at: int, left: int, used: dict[int, int]) -> Iterator[tuple[int, Filling]]:
        if next(budget, None) is None:
            return
        if left <= spare and not dominated(left, used):
            yield left, tuple(used.items())
        fitting = range(at, len(lengths))
        smaller = sum(lengths[i] * counts[lengths[i]] for i in fitting if lengths[i] <= left)
        for i in fitting:
            size = lengths[i]
            if size <= left and counts[size]:
                if left - smaller > spare:
                    return  # all that is left could not fill the room
                for copies in range(min(counts[size], left // size), 0, -1):
                    yield from extend(i + 1, left - copies * size, used | {size: copies})
                smaller -= size * counts[size]

    return extend(0, room, {})


def improve_layout(layout: list[tuple[int, Filling]], capacity: int, max_steps: int = 20_000) -> list[tuple[int, Filling]]:
    """A layout of the same pieces with fewer sequences, or ``layout`` if there is none or the steps end first.

    Branch and bound over all undominated fillings, one sequence at a time, so that without the limit the
    result is the optimum. A branch ends when its waste rules out fewer sequences than the incumbent's.
    """
    counts: dict[int, int] = {}
    for times, filling in layout:
        for size, copies in filling:
            counts[size] = counts.get(size, 0) + times * copies
    lengths = sorted(counts, reverse=True)
    total, pieces = sum(k * v for k, v in counts.items()), sum(counts.values())
    enough, best_n = least_sequences(counts, capacity), sum(times for times, _ in layout)
    budget = iter(range(max_steps))
    path: list[tuple[int, Filling]] = []  # waste and pieces of each sequence
    waste = 0

    def around_largest() -> Iterator[tuple[int, Filling]]:
        """Fillings of the next sequence, its largest piece included."""
        largest = next(x for x in lengths if counts[x])
        counts[largest] -= 1
        for lost, filling in undominated(counts, lengths, capacity - largest, (best_n - 1) * capacity - total - waste, budget):
            counts[largest] += 1
            yield lost, ((largest, 1 + dict(filling).get(largest, 0)), *(x for x in filling if x[0] != largest))
            counts[largest] -= 1
        counts[largest] += 1

    open_ = [around_largest()] if best_n > enough else []
    while open_ and best_n > enough:
        option = next(open_[-1], None)
        if option is None:
            open_.pop()
            sign, (lost, filling) = 1, path.pop() if path else (0, ())
        else:
            sign, (lost, filling) = -1, option
            path.append(option)
        for size, copies in filling:
            counts[size] += sign * copies
            pieces += sign * copies
        waste -= sign * lost
        if option is None:
            continue
        if not pieces and len(path) < best_n:
            layout, best_n = [(1, f) for _, f in path], len(path)
        hopeless = total + waste > (best_n - 1) * capacity
        open_.append(around_largest() if pieces and not hopeless else iter(()))
    return layout


def pack(pieces: DataFrame, capacity: int = 2048, max_nodes: int = 20_000) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset`` added or replaced.

    Needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. The pieces of a sequence
    follow each other from offset 0 without a gap. Repeated rows are packed like others.
    """
    spark = pieces.sparkSession
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    slots, sequence, taken = [], 0, dict.fromkeys(histogram, 0)
    for times, filling in improve_layout(best_layout(histogram, capacity, max_nodes), capacity, max_nodes):
        offset = 0
        for length, copies in filling:
            slots.append((length, taken[length], sequence, copies, offset))
            taken[length] += times * copies
            offset += copies * length
        sequence += times
    length, first, sequences, copies, offsets = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    starts = length * 2**44 + first

    # number the pieces of each length: within salted parts first, then add the parts before
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = salted.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    numbered = salted.withColumn("_within", within).join(parts, ["length", "_part"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, size.to_numpy() * 2**44 + number.to_numpy(), "right") - 1
        nth = number.to_numpy() - first[at]
        return pd.DataFrame(
            {"sequence_id": sequences[at] + nth // copies[at], "offset": offsets[at] + nth % copies[at] * size.to_numpy()}
        )

    return numbered.withColumn("_place", place("length", F.col("_before") + F.col("_within"))).select(
        *pieces.columns, "_place.sequence_id", "_place.offset"
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of ``documents`` goes in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
