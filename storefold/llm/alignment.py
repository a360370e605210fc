"""Align the tokens of two tokenizers, and say which pairs of tokens usually go together.

Both tokenizers cut the same bytes. Where a token of each ends, a group ends; tokens whose bytes overlap are
linked. A first pass over the texts counts how often each pair of ids is linked. The distinct pairs are numbered by a
minimal perfect hash, so that counts are dense vectors, which tasks fill and Spark adds up as a tree. A second pass
aligns the texts again and looks up the count of every link; the stored keys tell whether a pair was numbered.

Neither tokenizer joins a word to a space or line end behind it, so words with the space before them are aligned one by
one, and a task remembers those it has seen.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.packing import tokenizer_file, word_ids
from storefold.llm.perfect_hash import Numbering, build, mix
from storefold.llm.tables import read_table, written

MARK = "▁"
#: Words that a task remembers, and characters of text that it aligns at a time.
MEMORY_WORDS, CHUNK_CHARACTERS = 400_000, 1_000_000
#: Pairs whose function is built together, pairs that tasks hold counts of at a time, and counts summed together.
BUCKET_PAIRS, PAIRS_AT_ONCE, BLOCK_COUNTS = 50_000, 8_000_000, 65_536
WORD = re.compile(r"(?: +|\n+)[^ \n]*")
SURE_END = re.compile(r"(?<=\S)(?=[ \n])")
OTHER_SPACE = re.compile(r"[^\S \n]")


class Aligned(NamedTuple):
    """Some words' tokens."""

    counts: np.ndarray  # for each word: tokens of A, tokens of B, groups, links, and 1 if bytes were changed
    word: np.ndarray  # the word of each link
    pair: np.ndarray  # A's id * 2**32 + B's id
    groups: list[str]


class Aligner:
    def __init__(self, byte_model: str, piece_model: bytes):
        self.bpe = word_ids(byte_model).bpe
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a = [b""] * self.bpe.n_vocab
        for token in self.bpe.token_byte_values():
            self.a[self.bpe.encode_single_token(token)] = token
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(MARK in x.lstrip(MARK) or "\n" in x for x in names):
            raise ValueError("a piece goes on behind a space or line end")
        self.b = [
            bytes([int(x[3:-1], 16)]) if self.pieces.is_byte(i) else x.replace(MARK, " ").encode() for i, x in enumerate(names)
        ]
        self.a_length, self.b_length = (np.array([len(x) for x in t]) for t in (self.a, self.b))
        self.a_id = np.array([[f"{i},", f"{i}|"] for i in range(len(self.a))], object)
        self.b_id = np.array([[f"{i},", f"{i};"] for i in range(len(self.b))], object)
        self.space = self.pieces.piece_to_id(MARK)

    def align(self, words: list[str]) -> Aligned:
        """Words that begin with a space or line end, as ``WORD`` finds them."""
        a = self._byte_ids(words)
        # B puts a space in front, which stays apart from a line end
        b = self.pieces.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        b = [x if w[0] == " " else x[1:] for w, x in zip(words, b, strict=True)]
        counts = np.zeros((len(words), 5), np.int64)
        for i in [i for i, w in enumerate(words) if w == " "]:
            b[i] = [self.space]
        tokens = itertools.chain.from_iterable
        if b"".join([self.b[x] for x in tokens(b)]) != "".join(words).encode():
            for i, w in enumerate(words):
                if b"".join([self.b[x] for x in b[i]]) != w.encode():
                    a[i], b[i], counts[i, 4] = [], [], 1
        counts[:, 0], counts[:, 1] = list(map(len, a)), list(map(len, b))
        word = np.repeat(np.arange(len(words)), counts[:, 0])
        a, b = np.array(list(tokens(a)), np.int64), np.array(list(tokens(b)), np.int64)
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        # tokens that overlap share exactly one stretch between two neighbouring ends
        ends = np.union1d(a_end, b_end)
        in_a, in_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        both = (a_end[in_a] == ends) & (b_end[in_b] == ends)
        a_stop, b_stop = in_a[both] + 1, in_b[both] + 1
        counts[:, 2] = np.bincount(word[a_stop - 1], minlength=len(words))
        counts[:, 3] = np.bincount(word[in_a], minlength=len(words))
        groups = self._groups(a, b, a_stop, b_stop, counts[:, 2])
        return Aligned(counts, word[in_a], a[in_a] << 32 | b[in_b], groups)

    def _byte_ids(self, words: list[str]) -> list[list[int]]:
        # a word that ends in white space could run into the next one, the others are encoded as one text
        apart = {i: self.bpe.encode_ordinary(w) for i, w in enumerate(words) if w[-1].isspace()}
        joined = [w for i, w in enumerate(words) if i not in apart] if apart else words
        ids = self.bpe.encode_ordinary("".join(joined))
        ends = np.cumsum(self.a_length[ids])
        stops = np.searchsorted(ends, np.cumsum([len(w.encode()) for w in joined])) + 1
        found = (ids[i:j] for i, j in itertools.pairwise([0, *stops.tolist()]))
        return [apart[i] if i in apart else next(found) for i in range(len(words))]

    def _groups(self, a: np.ndarray, b: np.ndarray, a_stop: np.ndarray, b_stop: np.ndarray, n: np.ndarray) -> list[str]:
        """The groups of each word, written out."""
        # what stands behind each id: the next of its group, the other tokenizer's ids, or the next group
        a_text, b_text = self.a_id[a, 0], self.b_id[b, 0]
        a_text[a_stop - 1], b_text[b_stop - 1] = self.a_id[a[a_stop - 1], 1], self.b_id[b[b_stop - 1], 1]
        group = np.arange(len(a_stop))
        a_group, b_group = (np.repeat(group, np.diff(stop, prepend=0)) for stop in (a_stop, b_stop))
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        texts = np.r_[a_text, b_text][order].tolist()
        stops = np.r_[0, a_stop + b_stop][np.r_[0, np.cumsum(n)]].tolist()
        return ["".join(texts[i:j])[:-1] for i, j in itertools.pairwise(stops)]


class Words:
    """Numbers for words, and what a worker knows of each word."""

    def __init__(self, byte_model: str, piece_model: bytes):
        self.aligner = Aligner(byte_model, piece_model)
        self.number: dict[str, int] = {}
        self.counts = np.zeros((0, 5), np.int64)
        self.used = self.word = self.pair = np.zeros(0, np.int64)
        self.groups: list[str] = []

    def numbers(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if new:
            first = len(self.number)
            self.number.update(zip(new, itertools.count(first)))
            found = self.aligner.align(new)
            self.counts = np.concatenate([self.counts, found.counts])
            self.word, self.pair = np.r_[self.word, found.word + first], np.r_[self.pair, found.pair]
            self.groups += found.groups
        at = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        self.used = np.r_[self.used, np.zeros(len(new), np.int64)] + np.bincount(at, minlength=len(self.number))
        return at

    def full(self) -> bool:
        return len(self.number) > MEMORY_WORDS

    def forget(self) -> None:
        """Keep the half that was used most, without words used only once."""
        keep = self.used > max(1, np.partition(self.used, -MEMORY_WORDS // 2)[-MEMORY_WORDS // 2])
        number = np.cumsum(keep) - 1
        self.number = dict(zip(itertools.compress(self.number, keep), itertools.count()))
        self.groups = list(itertools.compress(self.groups, keep))
        self.counts, self.used = self.counts[keep], self.used[keep]
        known = keep[self.word]
        self.word, self.pair = number[self.word[known]], self.pair[known]


@functools.lru_cache(maxsize=1)
def worker_words(byte_model: str, piece_model: bytes) -> Words:
    """One memory for all tasks of a worker."""
    return Words(byte_model, piece_model)


def split_words(text: str) -> list[str]:
    """The words of a space and ``text``, each with the space before it."""
    text = " " + text
    # how mixed white space is cut depends on what follows it
    return SURE_END.split(text) if "\n " in text or " \n" in text or OTHER_SPACE.search(text) else WORD.findall(text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], np.ndarray]]:
    """Rows of a few texts, their words one after another, and the number of words of each."""
    for rows in batches:
        size = np.cumsum(pa.compute.fill_null(pa.compute.utf8_length(rows.column("text")), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(rows):
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + CHUNK_CHARACTERS, "right")))
            some = rows.slice(start, stop - start)
            words = [split_words(t) if t else [] for t in some.column("text").to_pylist()]
            yield some, list(itertools.chain.from_iterable(words)), np.array([len(w) for w in words])
            start = stop


def _sums(table: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Sums of so many rows each."""
    sums = np.concatenate([np.zeros((1, table.shape[1]), np.int64), np.cumsum(table, 0)])
    stop = np.cumsum(n)
    return sums[stop] - sums[stop - n]


def _pair_counts(docs: DataFrame, models) -> DataFrame:
    """(``pair``, ``place``, ``n``): linked ids, a hash of them, and how often a task saw them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_words(*models.value)
        seen = np.zeros(0, np.int64)

        def pairs() -> pa.RecordBatch:
            often = np.r_[seen, np.zeros(len(words.number) - len(seen), np.int64)][words.word]
            pair, at = np.unique(words.pair[often > 0], return_inverse=True)
            n = np.zeros(len(pair), np.int64)
            np.add.at(n, at, often[often > 0])
            return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(mix(pair, 0)), pa.array(n)], ["pair", "place", "n"])

        for _, text_words, n in _rows(batches):
            if words.full():
                yield pairs()
                words.forget()
                seen = np.zeros(0, np.int64)
            at = words.numbers(text_words)
            whole = _sums(words.counts[at, 4:], n)[:, 0] == 0
            seen = np.r_[seen, np.zeros(len(words.number) - len(seen), np.int64)]
            seen += np.bincount(at[np.repeat(whole, n)], minlength=len(seen))
        yield pairs()

    return written(docs.select("text").mapInArrow(count, "pair long, place long, n long"), "token-pairs")


def _numbered(counted: DataFrame) -> tuple[DataFrame, int, int]:
    """A perfect hash function for each bucket of pairs, the number of buckets, and that of pairs."""
    distinct = counted.select("pair", "place").distinct()
    distinct = written(distinct, "distinct-token-pairs")
    n_pairs = distinct.count()
    n_buckets = max(1, -(-n_pairs // BUCKET_PAIRS))

    def function(rows: pd.DataFrame) -> pd.DataFrame:
        sizes, bits, keys = build(rows.pair.to_numpy())
        return pd.DataFrame({"bucket": rows.bucket[:1], "sizes": [sizes], "bits": [bits.tobytes()], "keys": [keys.astype("<i8").tobytes()]})

    buckets = distinct.select("pair", (F.col("place") % n_buckets).alias("bucket")).groupBy("bucket")
    functions = buckets.applyInPandas(function, "bucket long, sizes array<long>, bits binary, keys binary")
    return written(functions, "token-pair-numbers"), n_buckets, n_pairs


def _summed(counted: DataFrame, shared, n_pairs: int) -> np.ndarray:
    """How often each numbered pair is linked: vectors of the tasks, added block by block in two steps."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_pairs, np.int64)
        for rows in batches:
            at = shared.value.find(rows.pair.to_numpy())
            np.add.at(total, at[at >= 0], rows.n.to_numpy()[at >= 0])
        for block, start in enumerate(range(0, n_pairs, BLOCK_COUNTS)):
            yield pd.DataFrame({"block": [block], "counts": [total[start : start + BLOCK_COUNTS].tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int64) for c in rows.counts], 0)
        return pd.DataFrame({"block": rows.block[:1], "counts": [total.tobytes()]})

    schema = "block long, counts binary"
    vectors = counted.select("pair", "n").mapInPandas(fill, schema).withColumn("branch", F.spark_partition_id() % F.lit(32))
    tree = vectors.groupBy("block", "branch").applyInPandas(add, schema).groupBy("block").applyInPandas(add, schema)
    blocks = sorted((r.block, r.counts) for r in tree.toLocalIterator())
    return np.frombuffer(b"".join(c for _, c in blocks), np.int64)


def align_tokens(docs: DataFrame, byte_model_path: str, piece_model_path: str) -> DataFrame:
    """One row per row of ``docs``, with how its tokens of both tokenizers lie.

    Tokenizer A is a byte-level BPE in the JSON format of the tokenizers library and encodes a space and ``text``; B is a
    SentencePiece model that puts the space in front itself. Special tokens in a text are plain text. Returns ``doc_id``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair no other pair with the same id of B outnumbers in
    all of ``docs``), ``count_sum`` (how often the linked pairs are linked in all of ``docs``, added up) and ``groups``, the
    digest of ``a1,a2|b1;a3|b2`` with the ids of every group.

    A text that is null or empty, or that a tokenizer does not give back byte by byte (B turns the character for its own
    space mark into a space), has no tokens: zeros and an empty ``groups``. Repeated rows count each. Columns other than
    ``doc_id`` and ``text`` are ignored. Tasks hold counts of ``PAIRS_AT_ONCE`` pairs; for more, the second pass is repeated.
    """
    spark = docs.sparkSession
    with open(byte_model_path, encoding="utf-8") as a, open(piece_model_path, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))  # as large as the vocabularies
    counted = _pair_counts(docs, models)
    functions, n_buckets, n_pairs = _numbered(counted)
    passes = max(1, -(-n_pairs // PAIRS_AT_ONCE))
    tables = []
    best = np.zeros(sentencepiece.SentencePieceProcessor(model_file=piece_model_path).get_piece_size(), np.int64)
    for turn in range(passes):
        some = functions.where(F.col("bucket") % passes == turn).toPandas()  # of about PAIRS_AT_ONCE pairs
        numbering = Numbering.join(n_buckets, *(some[c].tolist() for c in ("bucket", "sizes", "bits", "keys")))
        counts = _summed(counted, spark.sparkContext.broadcast(numbering), len(numbering.keys))
        np.maximum.at(best, numbering.keys & 0xFFFFFFFF, counts)
        # a pair without a number (-1) gets the 0 at the end
        tables.append(spark.sparkContext.broadcast((numbering, np.r_[counts, 0])))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = docs.select("doc_id", "text", *[F.lit(0).cast("long").alias(c) for c in numbers], F.lit("").alias("groups"))
    for table in tables:

        def look_up(pair: np.ndarray, table=table) -> tuple[np.ndarray, np.ndarray]:
            numbering, counts = table.value
            count = counts[numbering.find(pair)]
            return (count > 0) & (count == best[pair & 0xFFFFFFFF]), count

        def describe(batches: Iterator[pa.RecordBatch], look_up=look_up) -> Iterator[pa.RecordBatch]:
            words = worker_words(*models.value)
            scores, n_links = np.zeros((0, 2), np.int64), 0  # of the words and links looked up so far
            for some, text_words, n in _rows(batches):
                if words.full():
                    words.forget()
                    scores, n_links = scores[:0], 0
                at = words.numbers(text_words)
                scores = np.r_[scores, np.zeros((len(words.number) - len(scores), 2), np.int64)]
                np.add.at(scores, words.word[n_links:], np.stack(look_up(words.pair[n_links:]), 1))
                n_links = len(words.word)
                sums = _sums(np.concatenate([words.counts[at], scores[at]], 1), n)
                sums[sums[:, 4] > 0] = 0
                stops, at, groups = np.cumsum(n).tolist(), at.tolist(), words.groups
                digests = [
                    hashlib.sha256(";".join([groups[w] for w in at[i:j]]).encode()).hexdigest() if whole else ""
                    for i, j, whole in zip([0, *stops], stops, sums[:, 0].tolist(), strict=False)
                ]
                before = [some.column(c).to_numpy() for c in numbers[4:]]
                columns = [*sums[:, :4].T, sums[:, 5] + before[0], sums[:, 6] + before[1]]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("text"), *map(pa.array, columns), pa.array(digests, pa.string())],
                    ["doc_id", "text", *numbers, "groups"],
                )

        rows = rows.mapInArrow(describe, f"doc_id {id_type}, text string, {', '.join(c + ' long' for c in numbers)}, groups string")
        if table is not tables[-1]:
            rows = written(rows, "aligned-texts")
    return rows.drop("text")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers lie in each of ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    aligned = align_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return aligned.withColumnRenamed("groups", "groups_sha256")
