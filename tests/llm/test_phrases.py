"""Collocations of small made-up texts, against plain counting."""

import random
import re
from collections import Counter

import pytest

from storefold.llm import phrases

DOCS = "doc_id long, lang string, text string, n long, phrase string"  # the last two clash with result columns


def brute_force(rows, longest=3, min_count=10, top=2000):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    f[lang, *words[i : i + size]] += 1
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    out = []
    for (lang, *words), a in frequent.items():
        cuts = [(k, f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, l, r in cuts)
        holds = lambda p: any(list(p[i : i + len(words)]) == words for i in range(1, len(p) - len(words) + 1))
        if any(p[0] == lang and len(p) > len(words) + 1 and 100 * b >= 50 * a and holds(p) for p, b in frequent.items()):
            continue
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return ranked


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(i, *r, 7, "x") for i, r in enumerate(rows)], DOCS)
    return sorted(tuple(r) for r in phrases.collocations(docs, **options).collect())


def made_up_texts():
    rng = random.Random(1)
    words = ["a", "B", "é", "\U0001f600", "￮", "It's", "x\x00", "\x00x", "l" * 300, "c", "d"]
    text = lambda n: "".join(rng.choice(words[: rng.randint(1, 11)]) + rng.choice([" "] * 12 + ["  ", "\t ", ". ", "\n", " ,", "\r"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, "und", ""]), text(rng.randint(0, 60))) for _ in range(300)]
    return [*rows, ("en", None), (None, ""), ("de", " .\n"), ("en", text(20_000)), *[("en", "same old text here")] * 200]


@pytest.mark.parametrize(("bits", "chunk"), [(63, 2_000_000), (3, 2_000_000), (63, 50)])
def test_equal_to_plain_counting(spark, monkeypatch, bits, chunk):
    # 3 bits give nearly all phrases a fingerprint that others have too
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    rows = made_up_texts() if chunk > 50 else made_up_texts()[:100]
    assert mined(spark, rows, bits=bits) == sorted(brute_force(rows))


def test_only_the_best_and_longer_phrases(spark):
    rows = made_up_texts()[:200]
    assert mined(spark, rows, top=5, longest=4, min_count=3) == sorted(brute_force(rows, 4, 3, 5))


def test_products_beyond_64_bits(spark, monkeypatch):
    a, l, r = 3_123_456_789_012, 5_123_456_789_013, 4_123_456_789_017
    counts = [("en", "b c", a), ("en", "b", l), ("en", "c", r), ("en", None, l + r)]
    table = spark.createDataFrame(counts, "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: table)
    assert mined(spark, []) == [("en", 1, "b c", a, l, r, l + r, 1_000_000 * a * a // (l * r))]


def test_no_texts(spark):
    assert mined(spark, []) == []
    assert mined(spark, [("en", None), (None, "")]) == []
