"""Encode texts as word pieces with a unigram model, and decode them.

Spaces become a visible marker, and one more marker goes in front. The best segmentation is the one whose
pieces have the highest sum of log scores, found by a Viterbi pass over a double-array trie of the pieces'
bytes. A character that no piece covers is written as its bytes. Decoding gives back every text exactly.

The pass runs over many words side by side, one array operation for a step in all of them.
"""

from __future__ import annotations

import itertools
import math
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.packing import tokenizer_file
from storefold.llm.tables import in_chunks, read_table, with_fields

MARK = "▁"
#: Stands for a marker in the text itself, which must not turn into a space and is written as bytes.
#: No valid text holds this half of a surrogate pair.
LITERAL_MARK = "\udc81"
#: Log score of each byte of a character without a piece.
BYTE_SCORE = -20.0
#: Segments whose pieces a worker remembers; longer ones than so many bytes are encoded one by one.
MEMORY_SEGMENTS, SIDE_BY_SIDE_BYTES = 300_000, 100
#: Bytes of a character, by its first byte.
CHARACTER_BYTES = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)


class Vocabulary(NamedTuple):
    pieces: list[str]
    scores: list[float]
    first_byte: int  # id of the piece for byte 0; those of the other bytes follow

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """The pieces of a SentencePiece model file with byte pieces.

        A file made by merging pairs has merge ranks instead of log scores. They are turned into log scores
        by Zipf's law: a piece is the less likely the later it was merged.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        pieces = ["" if no else model.id_to_piece(i) for i, no in zip(ids, special, strict=True)]
        scores = [model.get_score(i) for i in ids]
        if all(s == int(s) for s in scores):
            rank = {i: n for n, i in enumerate(sorted((i for i in ids if pieces[i]), key=lambda i: -scores[i]))}
            total = math.log(sum(1 / (n + 1) for n in range(len(rank))))
            scores = [-math.log(rank[i] + 1) - total if i in rank else 0.0 for i in ids]
        return cls(pieces, scores, model.piece_to_id("<0x00>"))


class Trie(NamedTuple):
    """A double array: the child of node ``s`` by byte ``b`` is ``t = base[s] + b + 1``, if ``check[t] == s``."""

    base: array
    check: array
    value: array  # the piece that ends here, or -1

    @classmethod
    def build(cls, pieces: list[str]) -> Trie:
        children: list[dict[int, int]] = [{}]
        ends = {}
        for i, piece in enumerate(pieces):
            node = 0
            for b in piece.encode():
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                node = children[node][b]
            if piece:
                ends[node] = i
        size = 2 * len(children) + 1024
        base, check, value = array("i", [0]) * size, array("i", [-1]) * size, array("i", [-1]) * size
        place = {0: 0}
        check[0] = 0
        free = wide = 257  # from here on a slot suits any byte
        for node, own in enumerate(children):  # a parent comes before its children
            at = place[node]
            value[at] = ends.get(node, -1)
            if not own:
                continue
            while check[free] != -1:
                free += 1
            low = min(own)
            # single children fill gaps; wider nodes never search the crowded front again
            start = max(0, (free if len(own) == 1 else max(free, wide)) - low - 1)
            while any(check[start + b + 1] != -1 for b in own):
                start += 1
                if start + 258 > len(check):
                    for x, empty in ((base, 0), (check, -1), (value, -1)):
                        x.extend([empty] * 4096)
            base[at] = start
            if len(own) > 1:
                wide = start + low + 1
            for b, child in own.items():
                check[start + b + 1] = at
                place[child] = start + b + 1
        return cls(base, check, value)


class Encoder:
    def __init__(self, vocabulary: Vocabulary, trie: Trie):
        self.vocabulary, self.trie = vocabulary, trie
        # no piece has a marker behind another character, so texts may be cut before each run of markers, and around line ends
        if any(MARK in p.lstrip(MARK) or "\n" in p or "\0" in p for p in vocabulary.pieces):
            raise ValueError("a piece goes on behind a space or line end, or holds a zero byte")
        self.known: dict[str, tuple[bytes, str]] = {}  # ids as 32-bit numbers, and the text that they give
        self.raw = [x.replace(MARK, " ").encode() for x in vocabulary.pieces]
        self.raw += [b""] * (vocabulary.first_byte + 256 - len(self.raw))
        self.raw[vocabulary.first_byte : vocabulary.first_byte + 256] = [bytes([b]) for b in range(256)]
        self.scores = np.array(vocabulary.scores)
        self.base, self.check, self.value = (np.frombuffer(x, np.int32) for x in trie)

    def best_pieces(self, segment: str) -> list[int]:
        """The ids of the best segmentation; of equal ones, that with the longer last pieces."""
        text = segment.encode("utf-8", "surrogatepass")
        base, check, value = self.trie
        scores = self.vocabulary.scores
        end = len(text)
        best, back = [-math.inf] * (end + 1), [(0, -1)] * (end + 1)
        best[0] = 0.0
        for at in range(end):
            if text[at] & 0xC0 == 0x80 or best[at] == -math.inf:
                continue  # inside a character
            score, node = best[at], 0
            for stop in range(at, end):
                child = base[node] + text[stop] + 1
                if check[child] != node or child == 0:
                    break
                node = child
                piece = value[node]
                if piece >= 0 and score + scores[piece] > best[stop + 1]:
                    best[stop + 1], back[stop + 1] = score + scores[piece], (at, piece)
            stop = at + 1
            while stop < end and text[stop] & 0xC0 == 0x80:
                stop += 1
            if score + BYTE_SCORE * (stop - at) > best[stop]:
                best[stop], back[stop] = score + BYTE_SCORE * (stop - at), (at, -1)
        out: list[int] = []
        while end:
            at, piece = back[end]
            if piece >= 0:
                out.append(piece)
            else:
                raw = text[at:end].replace(LITERAL_MARK.encode(errors="surrogatepass"), MARK.encode())
                out.extend(self.vocabulary.first_byte + b for b in reversed(raw))
            end = at
        return out[::-1]

    def best_of_many(self, segments: list[str]) -> list[list[int]]:
        """``best_pieces`` of short segments, side by side."""
        if not segments:
            return []
        raw = [x.encode("utf-8", "surrogatepass") for x in segments]
        length = np.array([len(x) for x in raw])
        text = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)  # no piece reaches across a zero
        first = np.cumsum(length + 1) - length - 1
        best = np.full(len(text), -np.inf)
        source, chosen = np.zeros(len(text), np.int64), np.full(len(text), -1)
        best[first] = 0.0

        def reach(to: np.ndarray, score: np.ndarray, at: np.ndarray, piece: np.ndarray | int) -> None:
            better = score > best[to]
            to = to[better]
            best[to], source[to] = score[better], at[better]
            chosen[to] = piece if isinstance(piece, int) else piece[better]

        by_length = first[np.argsort(-length, kind="stable")]
        for step in range(length.max()):
            n = np.count_nonzero(length > step)
            start = by_length[:n] + step
            start = start[text[start] & 0xC0 != 0x80]  # not inside a character
            at, end, node = start, start, np.zeros(len(start), np.int32)
            while len(at):
                child = self.base[node] + text[end] + 1
                on = np.flatnonzero((self.check[child] == node) & (child != 0))
                at, end, node = at[on], end[on] + 1, child[on]
                piece = self.value[node]
                hit = np.flatnonzero(piece >= 0)
                reach(end[hit], best[at[hit]] + self.scores[piece[hit]], at[hit], piece[hit])
            size = CHARACTER_BYTES[text[start]]
            reach(start + size, best[start] + BYTE_SCORE * size, start, -1)

        path, word, at = [], np.arange(len(raw)), first + length
        while len(word):
            path.append((word, chosen[at]))
            at = source[at]
            on = at > first[word]
            word, at = word[on], at[on]
        word, piece = (np.concatenate(x) for x in zip(*path, strict=True))
        order = np.argsort(word[::-1], kind="stable")
        ids, stops = piece[::-1][order].tolist(), np.cumsum(np.bincount(word, minlength=len(raw))).tolist()
        spelled = np.bincount(word[piece < 0], minlength=len(raw)).tolist()  # characters written as bytes
        found = zip(segments, [0, *stops], stops, spelled, strict=False)
        return [self.best_pieces(x) if n else ids[i:j] for x, i, j, n in found]

    def encode_all(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """Ids of texts, and the texts made from them again; an empty text has none."""
        if len(self.known) > MEMORY_SEGMENTS:
            self.known.clear()
        marked = [MARK + x.replace(MARK, LITERAL_MARK).replace(" ", MARK) if x else "" for x in texts]
        segments = [SEGMENT.findall(x) for x in marked]
        new = [x for x in dict.fromkeys(itertools.chain.from_iterable(segments)) if x not in self.known]
        short = [x for x in new if len(x) <= SIDE_BY_SIDE_BYTES // 4]
        found = dict(zip(short, self.best_of_many(short), strict=True))
        for x in new:
            ids = found.get(x) or self.best_pieces(x)
            self.known[x] = array("i", ids).tobytes(), self._text(ids)
        parts = [list(map(self.known.__getitem__, own)) for own in segments]
        return [np.frombuffer(b"".join([i for i, _ in own]), np.int32) for own in parts], ["".join([t for _, t in own])[1:] for own in parts]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0][0].tolist()

    def _text(self, ids: list[int]) -> str:
        return b"".join([self.raw[i] for i in ids]).decode("utf-8", "surrogatepass")

    def decode(self, ids: list[int]) -> str:
        return self._text(ids)[1:]


SEGMENT = re.compile(f"{MARK}+[^{MARK}\n]*|\n+|[^{MARK}\n]+")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with the columns ``ids`` and ``decoded`` added or replaced.

    ``ids`` are those of the pieces of ``text``; null and empty texts have none. ``decoded`` is the text made
    from them again, equal to ``text`` (empty for null).
    """
    vocabulary = Vocabulary.read(model_path)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, Trie.build(vocabulary.pieces)))  # as large as the vocabulary
    docs = docs.drop("ids", "decoded")

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(*shared.value)
        for texts in in_chunks(batches):
            ids, decoded = encoder.encode_all([x or "" for x in texts])
            yield pd.DataFrame({"ids": ids, "decoded": decoded})

    return with_fields(docs, encode("text"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of each of ``documents``, and whether they decode to the same text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", same.alias("same_text"))
