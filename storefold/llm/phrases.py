"""Phrases whose words stand together more often than chance would have it, per language.

Every run of up to a few words gets a Rabin-Karp fingerprint: differences of prefix sums over a
polynomial of its bytes, worked out for a whole chunk of text at once. A first shuffle adds up the
occurrences of each fingerprint; most phrases are rare, and end there without their text having been
moved. In a second pass, the fingerprints that reached the limit point at places in the text. The phrase
is read there, every other occurrence is compared with it, and what remains is counted by its text. So two
phrases with the same fingerprint cost time but never change a count.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storefold.llm.tables import read_table, written

CHUNK_BYTES = 500_000
#: The base of the polynomial: odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Bits of the filter for each frequent fingerprint, and in all (128 MB).
FILTER_BITS, MAX_FILTER_BITS = 16, 1 << 30
#: What a byte does: 0 stands in a word, 1 ends a word, 2 also ends the piece of text.
ROLE = np.zeros(256, np.uint8)
ROLE[list(b" \t")] = 1
ROLE[list(b".,;:!?\n\v\f\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class Runs(NamedTuple):
    """All runs of words in a chunk of text."""

    text: np.ndarray  # the words' bytes, one byte between them
    start: np.ndarray
    stop: np.ndarray
    fingerprint: np.ndarray
    n_words: int  # words of the chunk


def word_runs(chunk: np.ndarray, lang: str, longest: int, bits: int) -> Runs:
    """Runs of 1 to ``longest`` words that no punctuation interrupts, with fingerprints of so many bits."""
    role = ROLE[chunk]
    inside = np.r_[False, role == 0, False]
    first = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    after = np.flatnonzero(~inside[2:] & inside[1:-1]) + 1
    piece = np.cumsum(role == 2)[first]
    text = np.where(role == 0, LOWER[chunk], 32)[inside[1:-1] | inside[:-2]].astype(np.uint8)
    length = after - first
    stop = np.cumsum(length + 1) - 1
    start = stop - length
    size = 1 << max(1, len(text)).bit_length()
    sums = np.r_[np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[: len(text)])]
    inverse = _powers(pow(BASE, -1, 1 << 64), size)
    starts, stops = [start], [stop]
    for n in range(1, longest):
        whole = np.flatnonzero(piece[n:] == piece[:-n])
        starts.append(start[whole])
        stops.append(stop[whole + n])
    start, stop = np.concatenate(starts), np.concatenate(stops)
    mixed = (sums[stop] - sums[start]) * inverse[start]
    mixed = (mixed ^ np.uint64(zlib.crc32(lang.encode()) << 20)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return Runs(text, start, stop, mixed >> np.uint64(64 - bits), len(length))


def _cut(joined: np.ndarray) -> Iterator[np.ndarray]:
    """The same bytes in pieces of about ``CHUNK_BYTES``, each up to the next punctuation."""
    start = 0
    while start < len(joined):
        stop = start + CHUNK_BYTES
        while stop < len(joined):
            breaks = np.flatnonzero(ROLE[joined[stop : stop + CHUNK_BYTES]] == 2)
            if len(breaks):
                stop += int(breaks[0])
                break
            stop += CHUNK_BYTES
        yield joined[start:stop]
        start = stop


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """(language, bytes) of all texts, short ones together, long ones cut at punctuation."""
    for rows in batches:
        langs = rows.column("lang")
        for lang in langs.unique().to_pylist():
            texts, size = [], 0
            for text in rows.column("text").filter(pa.compute.equal(langs, lang)):
                texts.append(text.as_py().encode())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    for chunk in _cut(np.frombuffer(b"\n".join(texts), np.uint8)):
                        yield lang, chunk
                    texts, size = [], 0
            if texts:
                yield lang, np.frombuffer(b"\n".join(texts), np.uint8)


def _same_text(runs: Runs, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the runs numbered ``a`` have the text of those numbered ``b``."""
    length = runs.stop[a] - runs.start[a]
    same = length == runs.stop[b] - runs.start[b]
    a, b, length = a[same], b[same], length[same]
    if len(a):
        begins = np.cumsum(length) - length
        within = np.arange(length.sum()) - np.repeat(begins, length)
        equal = runs.text[np.repeat(runs.start[a], length) + within] == runs.text[np.repeat(runs.start[b], length) + within]
        same[same] = np.logical_and.reduceat(equal, begins)
    return same


def phrase_counts(docs: DataFrame, longest: int = 3, min_count: int = 10, bits: int = 63) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for all phrases of 1 to ``longest`` words with ``n`` >= ``min_count``.

    One more row for each language, with a null ``phrase``, counts all its words. See ``collocations`` for what
    a word is. ``bits`` is the length of the fingerprints.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in _chunks(batches):
            which, n = np.unique(word_runs(chunk, lang, longest, bits).fingerprint, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(which.astype(np.int64)), pa.array(n.astype(np.int64))], ["fingerprint", "n"])

    totals = texts.mapInArrow(count, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    frequent = written(totals.where(F.col("n") >= min_count).select("fingerprint"), "frequent-fingerprints")
    size = min(MAX_FILTER_BITS, 1 << max(15, (FILTER_BITS * frequent.count()).bit_length()))
    place = F.col("fingerprint").bitwiseAND(size - 1) + 1  # these bitmaps count from 1
    maps = frequent.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bitmap = np.zeros(size // 8, np.uint8)
    for r in maps.toLocalIterator():  # size / 8 bytes in all
        at = (r.block - 1) * 4096
        bitmap[at : at + 4096] = np.frombuffer(r.bits, np.uint8)
    shared = spark.sparkContext.broadcast(bitmap)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in _chunks(batches):
            runs = word_runs(chunk, lang, longest, bits)
            at = runs.fingerprint & np.uint64(size - 1)
            seen = np.flatnonzero(shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
            _, pointer, which = np.unique(runs.fingerprint[seen], return_index=True, return_inverse=True)
            same = _same_text(runs, seen, seen[pointer][which])
            n = np.bincount(which[same], minlength=len(pointer))
            place, n = np.r_[seen[pointer], seen[~same]], np.r_[n, np.ones((~same).sum(), np.int64)]
            text = runs.text.tobytes()
            phrases = [text[i:j] for i, j in zip(runs.start[place].tolist(), runs.stop[place].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * (len(n) + 1)),
                    pa.array([*phrases, None], pa.binary()).cast(pa.string()),
                    pa.array(np.r_[n, runs.n_words].astype(np.int64)),
                ],
                ["lang", "phrase", "n"],
            )

    found = texts.mapInArrow(read, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return written(found.where((F.col("n") >= min_count) | F.col("phrase").isNull()), "phrase-counts")


def _words(first: str, n: str) -> Column:
    return F.expr(f"array_join(slice(words, {first}, {n}), ' ')")


def _top(scored: DataFrame, top: int) -> DataFrame:
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # a language's phrases are first ranked in groups, so that no task sorts all of them
    group = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order)))
    ranked = near.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top)


def collocations(
    docs: DataFrame, longest: int = 3, min_count: int = 10, inside_percent: int = 50, top: int = 2000, bits: int = 63
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase is a run of 2 to ``longest`` words with at least ``min_count`` occurrences (``a``), overlapping ones included.
    Words are lower-cased (A to Z), end at a space or tab, and a phrase never crosses a line end or one of ``.,;:!?``.
    Cut in two, a phrase scores 1,000,000 * a * a / (l * r), rounded down, for the occurrences ``l`` and ``r`` of its
    parts; the cut with the lowest score counts, of equal ones the first. ``n`` is the number of words of the language. A
    phrase is left out if a longer one holds it and has at least ``inside_percent`` percent of its occurrences.

    Only ``lang`` and ``text`` are read. A null language is ``und``; null and empty texts have no words; repeated rows count
    each. Ties are ranked by occurrences, then by the phrase's bytes. A piece of text without punctuation is held in memory
    whole, and so are bits for the frequent fingerprints, 128 MB at most.
    """
    counts = phrase_counts(docs, longest, min_count, bits)
    known = counts.where("phrase is not null")
    phrases = known.withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " ")).where("size(words) > 1")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "lang", "phrase", "a", "k", _words("1", "k").alias("left"), _words("k + 1", "size(words)").alias("right")
    )
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    exact = "cast(1000000 as decimal(7)) * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    inner = phrases.where("size(words) > 2").withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)")))
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
    inner = inner.groupBy("lang", _words("at", "size").alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= inside_percent * F.col("a"), F.lit(False))
    scored = scored.join(inner, ["lang", "phrase"], "left").where(~covered)
    totals = counts.where("phrase is null").select("lang", "n")
    return _top(scored, top).join(F.broadcast(totals), "lang").select(  # one row for each language
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations in ``documents`` of each language."""
    return collocations(read_table(spark, sf_dir, "documents"))
