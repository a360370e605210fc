"""Language identification of mixed texts, word by word.

Each word is scored for every language by its letter trigrams; the script of the word first
rules out languages never written in it. A Viterbi pass over the words, with a penalty for
changing the language, then labels spans of text. Trigram counts are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storefold.llm.folds import held_out
from storefold.llm.tables import in_chunks, read_table, with_fields

BUCKETS = 1 << 16
#: Log-likelihood that a change of language must gain.
SWITCH = 12.0
#: First code points of Unicode's script blocks; neighbours of one script share a name.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"),
    (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
]
_STARTS = np.array([s for s, _ in SCRIPTS])
_NAMES = sorted({n for _, n in SCRIPTS})
_BLOCK_SCRIPT = np.array([_NAMES.index(n) for _, n in SCRIPTS])
_LIMIT = 0x32000
_LETTER = np.array([chr(c).isalpha() for c in range(_LIMIT)])
_LOWER = np.array([ord(chr(c).lower()[0]) for c in range(_LIMIT)], np.uint32)


class Words(NamedTuple):
    """The words of several texts, one after another."""

    text: np.ndarray  # the text of each word
    start: np.ndarray  # where it starts in that text, in characters
    length: np.ndarray
    script: np.ndarray
    trigrams: np.ndarray  # a bucket for each letter
    first: np.ndarray  # each word's first letter in ``trigrams``


def split_words(texts: list[str | None]) -> Words:
    """Runs of letters; null texts have none."""
    texts = [(x or "") + "\n" for x in texts]
    code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    code = np.where(code < _LIMIT, code, 0)
    letter = _LETTER[code]
    low = np.where(letter, _LOWER[code], 32).astype(np.uint32)
    at = np.flatnonzero(letter)
    before = np.where(at > 0, low[at - 1], 32)
    hashed = before * np.uint32(0x9E3779B1) ^ low[at] * np.uint32(0x85EBCA6B) ^ low[at + 1] * np.uint32(0xC2B2AE35)
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    first = np.flatnonzero(before == 32)
    begins = at[first]
    ends = np.cumsum([len(x) for x in texts])
    text = np.searchsorted(ends, begins, "right")
    return Words(
        text,
        begins - np.r_[0, ends][text],
        np.diff(np.r_[first, len(at)]),
        _BLOCK_SCRIPT[np.searchsorted(_STARTS, code[begins], "right") - 1],
        hashed >> np.uint32(16),
        first,
    )


class LanguageModel(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray  # log probability by bucket and language
    scripts: np.ndarray  # whether the language uses the script


def fit(docs: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang``, at most ``per_language`` texts of a language.

    Rows without text or language are passed over. Texts are chosen by a hash of their content.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    first = known.select("lang", "hash").distinct()
    # first within groups, so that no task ranks all texts of a language
    for group in (["lang", F.pmod("hash", F.lit(256))], ["lang"]):
        order = Window.partitionBy(*group).orderBy("hash")
        first = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    last = first.groupBy("lang").agg(F.max("hash").alias("last"))
    # one row for each language; copies of a text count once
    chosen = known.join(F.broadcast(last), "lang").where("hash <= last").dropDuplicates(["lang", "hash"]).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, texts in rows.groupby("lang").text:
                for at in range(0, len(texts), 200):
                    words = split_words(texts.tolist()[at : at + 200])
                    for kind, values in (("trigram", words.trigrams), ("script", words.script)):
                        which, n = np.unique(values, return_counts=True)
                        yield pd.DataFrame({"lang": lang, "kind": kind, "value": which.astype(np.int64), "n": n})

    counts = (
        chosen.mapInPandas(count, "lang string, kind string, value long, n long")
        .groupBy("lang", "kind", "value")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # one row for each language and bucket at most
    )
    languages = sorted(counts.lang.unique())
    trigrams, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((len(_NAMES), len(languages)))
    column = counts.lang.map({x: i for i, x in enumerate(languages)}).to_numpy(int)
    for kind, table in (("trigram", trigrams), ("script", scripts)):
        own = (counts.kind == kind).to_numpy()
        table[counts.value[own], column[own]] = counts.n[own]
    trigrams = np.log((trigrams + 0.05) / (trigrams.sum(0) + 0.05 * BUCKETS))
    return LanguageModel(languages, trigrams.astype(np.float32), scripts > 0.001 * scripts.sum(0))


def _scores(words: Words, model: LanguageModel) -> np.ndarray:
    scores = np.add.reduceat(model.trigrams[words.trigrams], words.first, axis=0)
    candidates = model.scripts[words.script]
    known = candidates.any(1, keepdims=True)
    return np.where(candidates | ~known, scores, scores - 100).astype(np.float32)


def best_path(scores: np.ndarray, first: np.ndarray, n: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label of each word, for many texts side by side.

    ``scores`` has a row for each word; text ``i`` has ``n[i]`` words from ``first[i]`` on.
    """
    order = np.argsort(-n, kind="stable")
    first, n = first[order], n[order]
    active = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0), "left")  # texts with a word at each step
    number = np.uint8 if scores.shape[1] <= 256 else np.uint32  # there may be more languages than a byte tells apart
    source = np.empty(scores.shape, number)
    total = np.zeros((len(n), scores.shape[1]))
    own = np.arange(scores.shape[1], dtype=number)
    for step, k in enumerate(active):
        at, now = first[:k] + step, total[:k]
        best = now.argmax(1)
        value = now[np.arange(k), best][:, None] - switch
        source[at] = np.where(now >= value, own, best[:, None])
        total[:k] = np.maximum(now, value) + scores[at]
    label = np.empty(len(scores), number)
    last = total.argmax(1).astype(number)
    for step in range(len(active) - 1, -1, -1):
        k = active[step]
        at = first[:k] + step
        label[at] = last[:k]
        last[:k] = source[at, last[:k]]
    return label


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns ``lang_pred``, ``score`` and ``spans`` added or replaced.

    ``spans`` lists (``start``, ``end``, ``lang``) in characters of ``text``; ``lang_pred`` is the language
    with most letters in them (the first by name of equals) and ``score`` its share. A text that is null or
    has no letters, and any text for a model without languages, is ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score", "spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 KB for each language

    @F.pandas_udf("lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known.languages, "und"], object)
        for texts in in_chunks(batches, 3_000_000):
            parts, all_scores, text = [], [], []
            for at in range(0, len(texts) if known.languages else 0, 200):
                words = split_words(texts.iloc[at : at + 200].tolist())
                if len(words.text):
                    all_scores.append(_scores(words, known))
                    text.append(words.text + at)
                    parts.append(np.stack([words.start, words.start + words.length, words.length]).astype(np.int32))
            lang, score = np.full(len(texts), len(known.languages)), np.zeros(len(texts))
            spans: list[list] = [[] for _ in range(len(texts))]
            if parts:
                text, (start, end, length) = np.concatenate(text), np.concatenate(parts, 1)
                n = np.bincount(text, minlength=len(texts))
                label = best_path(np.concatenate(all_scores), np.cumsum(n) - n, n).astype(int)
                letters = np.zeros((len(texts), len(known.languages)))
                np.add.at(letters, (text, label), length)
                some = n > 0
                lang[some] = letters[some].argmax(1)
                score[some] = letters[some].max(1) / letters[some].sum(1)
                new = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(label) != 0)])
                for i, s, e, x in zip(text[new], start[new], end[np.r_[new[1:] - 1, len(end) - 1]], names[label[new]], strict=True):
                    spans[i].append({"start": int(s), "end": int(e), "lang": x})
            yield pd.DataFrame({"lang_pred": names[lang], "score": score, "spans": spans})

    return with_fields(docs, identify("text"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each of ``documents``, learned from those that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs.where(~held_out("doc_id")))
    return label_languages(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model).drop("text")
