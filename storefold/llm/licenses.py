"""Find licence notices: an exact set-similarity join of text blocks with templates.

A block is a run of words as long as the template. It meets the template if it holds at
least a given share of the template's distinct words. The template's words are ordered from the
rarest to the commonest in the whole corpus. A block that meets the threshold must share
one of the first few, however the rest falls (prefix filter), a text with too few words can't
(length filter), and only places around such a word are counted (positional filter). Licences of one family
share most of their words, so a block must also hold the words that tell its licence from the others. A
phrase is a template whose words must all follow each other; it is looked up by its rarest word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.tables import in_chunks, read_table, with_fields

#: Phrases and the label each stands for.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
_MIT = rb"(?<!organization )obtaining a copy of (this|the) software\b(?! and associated documentation files the software to deal with)"
_APACHE = rb"apache (software )?license (version |v ?)?2\b"
_GPL = rb"gnu general public license (gpl )?(as published by the free software foundation )?(either )?(version |v ?)3\b"
_MPL = rb"mozilla public license (mpl )?(version |v ?)?2\b"
_CC = rb"creative commons attribution non ?commercial\b(?! (share ?alike|no ?deriv))"
#: Words of well-known licence notices, the label, and what tells the licence from its relatives: a pattern
#: that the block must hold, over small words with single spaces. It may look at the words behind the block.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", _MIT),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance", "apache-2", _APACHE),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", b""),
    ("licensed under the gnu general public license version 3", "gpl-3", _GPL),
    (
        "redistribute it and or modify it under the terms of the gnu general public license"
        " as published by the free software foundation either version 3 of the license",
        "gpl-3",
        _GPL,
    ),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2", _MPL),
    ("licensed under a creative commons attribution noncommercial license", "cc-by-nc", _CC),
    ("licensed under a creative commons attribution non commercial license", "cc-by-nc", _CC),
    ("licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc", _CC),
]
#: How many words behind a block a pattern can see.
WORDS_BEHIND = 10
#: ASCII capitals become small, ASCII characters other than letters and digits separate words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Template(NamedTuple):
    words: tuple[bytes, ...]
    label: str
    is_phrase: bool
    telling: re.Pattern[bytes]

    def is_told(self, words: list[bytes], start: int) -> bool:
        """Whether the telling words stand in the block from ``start`` on."""
        stop = start + len(self.words)
        block = b" ".join(words[start:stop])
        found = self.telling.search(b" ".join([block, *words[stop : stop + WORDS_BEHIND]]))
        return found is not None and found.end() <= len(block)


def templates(phrases: list[tuple[str, str]], notices: list[tuple[str, str, bytes]]) -> list[Template]:
    whole = [Template(tuple(split_words(t)), label, True, re.compile(b"")) for t, label in phrases]
    return whole + [Template(tuple(split_words(t)), label, False, re.compile(telling)) for t, label, telling in notices]


def word_frequencies(docs: DataFrame, found: list[Template]) -> dict[bytes, int]:
    """How often each template word occurs in all texts."""
    wanted = {w for t in found for w in t.words}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = Counter()
        for rows in batches:
            for text in rows.text:
                n.update(filter(wanted.__contains__, split_words(text)))
        yield pd.DataFrame(list(n.items()), columns=["word", "n"])

    counts = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}  # a row for each template word at most


class _Matcher:
    def __init__(self, found: list[Template], frequency: dict[bytes, int], share: float):
        self.share = share
        self.by_word: dict[bytes, list] = {}
        for t in found:
            order = sorted(set(t.words), key=lambda w: (frequency.get(w, 0), w))
            least = len(order) if t.is_phrase else math.ceil(share * len(order) - 1e-9)
            for word in order[: len(order) - least + 1]:
                self.by_word.setdefault(word, []).append((t, least))

    def __call__(self, words: list[bytes]) -> list[dict]:
        out = {}
        for at in [i for i, w in enumerate(words) if w in self.by_word]:
            for t, least in self.by_word[words[at]]:
                n = len(t.words)
                if len(words) < least:
                    continue
                if t.is_phrase:
                    starts = {at - i for i, w in enumerate(t.words) if w == words[at]}
                    blocks = [(s, n, 1.0) for s in starts if s >= 0 and tuple(words[s : s + n]) == t.words]
                else:
                    blocks = self._fullest(words, at, t, least)
                for start, length, score in blocks:
                    if (t.label, t.is_phrase, start) in out and out[t.label, t.is_phrase, start]["share"] >= score:
                        continue
                    out[t.label, t.is_phrase, start] = {
                        "label": t.label, "is_phrase": t.is_phrase, "start": start, "length": length, "share": score,
                    }
        return sorted(out.values(), key=lambda m: (m["start"], not m["is_phrase"], m["label"]))

    @staticmethod
    def _fullest(words: list[bytes], at: int, t: Template, least: int) -> list[tuple[int, int, float]]:
        """The first of the fullest blocks around a word that hold the telling words, if it is full enough."""
        wanted, n = set(t.words), len(t.words)
        best = []
        for start in range(max(0, at - n + 1), min(at, max(0, len(words) - n)) + 1):
            shared = len(wanted.intersection(words[start : start + n]))
            if shared >= least and t.is_told(words, start):
                best, least = [(start, min(n, len(words)), shared / len(wanted))], shared + 1
        return best


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = 0.8) -> DataFrame:
    """``docs`` with the columns ``n_words`` and ``matches`` added or replaced.

    ``matches`` lists (``label``, ``is_phrase``, ``start``, ``length``, ``share``) in words from 0: every place of
    a phrase, and around each telling word the block that holds most of a notice, if that is at least
    ``share`` of its distinct words and its telling words are among them. Null texts count as empty and have no words.
    """
    docs = docs.drop("n_words", "matches")
    found = templates(phrases, notices)
    frequency = word_frequencies(docs, found)

    @F.pandas_udf(
        "n_words long, matches array<struct<label: string, is_phrase: boolean, start: long, length: long, share: double>>"
    )
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        match = _Matcher(found, frequency, share)
        for texts in in_chunks(batches):
            rows = []
            for text in texts:
                words = split_words(text)
                rows.append((len(words), match(words)))
            yield pd.DataFrame(rows, columns=["n_words", "matches"])

    return with_fields(docs, scan("text"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in each of ``documents``."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("matches", lambda m: m["is_phrase"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(phrases, lambda m: m["start"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
