"""Corpus operators on small made-up rows, odd ones included, against plain Python."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from storefold.llm import chat, exact, language, licenses, near_text, packing, pieces, sharding, toxicity

DOCS = "doc_id long, text string, kept string, score string"  # the last two clash with result columns


def made_up_docs():
    """Random words with near copies, copies, empty and very long texts, and repeated rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "  \n", "one two", "One TWO", "é " * 5]
    for _ in range(12):
        base = [word() for _ in range(120)]
        texts.append(" ".join(base))
        for edits in (0, 1, 3, 6, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(120)] = word()
            texts.append(" ".join(copy))
    texts.append(" ".join(word() for _ in range(30_000)))
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[7], (None, "one two", "x", "y")]


def linked_groups(rows, words):
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sets, group


@pytest.mark.parametrize("block_rows", [2000, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_text, "BLOCK_ROWS", block_rows)
    rows = made_up_docs()
    found = near_text.near_duplicates(spark.createDataFrame(rows, DOCS), words=4).collect()
    sets, group = linked_groups(rows, 4)
    smallest = {}
    for (i, *_), g in zip(rows, group, strict=True):
        if i is not None:
            smallest[g] = min(smallest.get(g, i), i)
    expected = sorted((i if i is not None else -1, len(s), smallest[g]) for (i, *_), s, g in zip(rows, sets, group, strict=True))
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_shingles, r.component_id) for r in found) == expected


def test_exact_copies_and_later_batches(spark):
    docs = spark.createDataFrame([(1, "a", "", ""), (5, "a", "", ""), (2, None, "", ""), (3, "", "", ""), (4, "A", "", "")], DOCS)
    index = exact.new_index(spark, docs)
    first = {r.doc_id: r for r in index.add(docs).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in first.items()} == {
        1: (5, 2, False), 5: (5, 2, True), 2: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True),
    }
    later = index.add(spark.createDataFrame([(9, "a", "", ""), (8, "new", "", "")], DOCS)).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in later} == {9: (5, False), 8: (8, True)}
    assert index.add(docs.limit(0)).count() == 0
    # a failed job adds its rows once more
    batch = spark.createDataFrame([(11, "newer", "", ""), (12, "newer", "", ""), (13, "a", "", "")], DOCS)
    answers = [sorted(map(tuple, index.add(batch, "monday").collect())) for _ in range(2)]
    assert answers[0] == answers[1] and [r[3] for r in answers[0]] == [False, True, False]
    index.drop()
    assert not spark.catalog.tableExists(index.name)


def test_packing_is_gapless_and_ids_are_those_of_the_library(spark):
    rows = made_up_docs() + [(99, "  two  spaces\n \n it's <|endoftext|> 12,5 ", "", "")]
    path = packing.tokenizer_file()
    packed = packing.pack(packing.token_pieces(spark.createDataFrame(rows, DOCS), path, 512), 512).toPandas()
    library = Tokenizer.from_file(path)
    expected = sorted(zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for _, t, *_ in rows[:7] + rows[-1:])
    whole = packed[packed.doc_id.isna() | packed.doc_id.isin([r[0] for r in rows[:7]] + [99])]
    joined = whole[whole.doc_id.notna()].sort_values("piece").groupby("doc_id").ids.agg(b"".join)
    assert sorted(zlib.crc32(x) for x in joined) == expected
    end = 0
    for _, sequence in packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        end = max(end, sequence.length.sum())
    assert end <= 512


def test_layout_is_optimal_on_small_cases():
    # 6 + 4, 5 + 5 and 7 + 3 fill three sequences; taking the largest fit first is enough here
    assert sum(n for n, _ in packing.best_layout({6: 1, 4: 1, 5: 2, 7: 1, 3: 1}, 10)) == 3
    assert packing.least_sequences({6: 3}, 10) == 3
    rng = random.Random(1)
    for _ in range(50):
        histogram = {rng.randint(1, 20): rng.randint(1, 5) for _ in range(6)}
        layout = packing.best_layout(histogram, 20)
        used = {}
        for n, filling in layout:
            assert sum(size * copies for size, copies in filling) <= 20
            for size, copies in filling:
                used[size] = used.get(size, 0) + n * copies
        assert used == histogram
        assert sum(n for n, _ in layout) >= packing.least_sequences(histogram, 20)


def test_shards_fit_and_only_full_ones_split(spark):
    rows = [(i, "x" * (i % 50), "", "") for i in range(3000)] + [(7, "same", "", "")] * 500 + [(-1, "y" * 5000, "", ""), (None, None, "", "")]
    found = sharding.assign_shards(spark.createDataFrame(rows, DOCS), ["doc_id", "text"], sharding.F.octet_length("text"), 1000).toPandas()
    assert len(found) == len(rows)
    total = found.groupby("shard").n_bytes.sum()
    assert (total[total > 1000] == 5000).all() and (total > 1000).sum() == 1
    small = [s for s in total.index if total[s] <= 1000]
    assert not any(a != b and b.startswith(a) for a in small for b in small)
    for s in small:  # the bucket that a shard was split from was too large
        assert found[found.shard.str.startswith(s[:-1])].n_bytes.sum() > 1000


def test_language_spans(spark):
    english, german = "the cat and the dog with this thing ", "der Hund und die Katze mit einem Ding "
    learn = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.fit(learn)
    docs = spark.createDataFrame([(1, english * 3 + german * 9, "", ""), (2, "12 !", "", ""), (3, None, "", "")], DOCS)
    found = {r.doc_id: r for r in language.label_languages(docs, model).collect()}
    assert [s.lang for s in found[1].spans] == ["en", "de"] and found[1].lang_pred == "de"
    assert {(found[i].lang_pred, found[i].score) for i in (2, 3)} == {("und", 0.0)}


def test_more_languages_than_a_byte_tells_apart():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 1, (2000, 300)).astype(np.float32)
    scores[:1000, 280] += 8
    scores[1000:, 24] += 8
    label = language.best_path(scores, np.array([0]), np.array([2000]))
    assert (label[:1000] == 280).all() and (label[1000:] == 24).all()


def test_long_texts_are_labelled_as_exactly_as_short_ones():
    # both halves are equal, and a million words lie before the second
    part = np.random.default_rng(2).normal(-40, 4, (1_000_000, 2)).astype(np.float32)
    label = language.best_path(np.concatenate([part, part]), np.array([0]), np.array([2_000_000]))
    again = language.best_path(part, np.array([0]), np.array([1_000_000]))
    assert (label[1_000_000:] != again).mean() < 1e-4


def test_toxic_clauses():
    lexicon = toxicity.Lexicon({"fool$": 0.9})
    plain, _ = toxicity.clause_weights("you are a fool", lexicon)
    negated, _ = toxicity.clause_weights("you are not a fool", lexicon)
    reported, _ = toxicity.clause_weights("he said you are a fool", lexicon)
    assert plain[0] > reported[0] > negated[0] > 0
    assert toxicity.clause_weights("a foolish kill", lexicon) == ([], 0.0)


def test_license_places_and_notices(spark):
    docs = spark.createDataFrame(
        [(1, "Under the MIT-License, under THE mit license", "", ""), (2, "permission is granted free of charge to any person obtaining a copy of this software hereby", "", ""), (3, None, "", "")], DOCS
    )
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(m.label, m.start, m.is_phrase) for m in found[1].matches] == [("mit", 0, True), ("mit", 4, True)]
    assert [(m.label, m.is_phrase) for m in found[2].matches][:1] == [("mit", False)]
    assert (found[3].n_words, found[3].matches) == (0, [])


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the GNU General Public License, version 3.", {"gpl-3"}),
        ("Licensed under the GNU General Public License version 2", set()),
        ("licensed under the GNU Lesser General Public License version 3", set()),
        ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
         " the Free Software Foundation, either version 3 of the License, or (at your option) any later version", {"gpl-3"}),
        ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
         " the Free Software Foundation; either version 2 of the License, or (at your option) any later version", set()),
        ("It is licensed under a Creative Commons Attribution-NonCommercial License", {"cc-by-nc"}),
        ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", {"cc-by-nc"}),
        ("It is licensed under a Creative Commons Attribution License", set()),
        ("It is licensed under a Creative Commons Attribution-ShareAlike License", set()),
        ("It is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License", set()),
        ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance', {"apache-2"}),
        ('Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except'
         " in compliance with the License", set()),
        ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", set()),
    ],
)
def test_notices_of_related_licenses_are_told_apart(text, labels):
    match = licenses._Matcher(licenses.templates([], licenses.NOTICES), {}, 0.8)
    assert {m["label"] for m in match(licenses.split_words(text))} == labels


def test_pieces_are_the_best_and_decode():
    vocabulary = pieces.Vocabulary(["▁", "a", "b", "ab", "▁a", "▁ab", "ba"], [-3.0, -2.0, -2.5, -4.0, -4.5, -7.5, -1.0], 100)
    encoder = pieces.Encoder(vocabulary, pieces.Trie.build(vocabulary.pieces))

    def best(text):
        scores = [s + best(text[len(p) :]) for p, s in zip(*vocabulary[:2], strict=True) if text.startswith(p)]
        return max(scores) if scores else 0.0 if not text else -1e9

    for text in ("a", "ab", "abba", "baab ab", "b  a"):
        ids = encoder.encode(text)
        assert sum(vocabulary.scores[i] for i in ids) == best("▁" + text.replace(" ", "▁"))
        assert encoder.decode(ids) == text
    for text in ("", "▁ é\n", "日本 \U0001f600"):
        assert encoder.decode(encoder.encode(text)) == text


def test_piece_ids_of_a_table_are_those_of_single_words(spark):
    path = packing.tokenizer_file("piece_bpe_32k.model")
    vocabulary = pieces.Vocabulary.read(path)
    encoder = pieces.Encoder(vocabulary, pieces.Trie.build(vocabulary.pieces))
    texts = [None, "", " ", "a\n\n b", "x▁y \x00 \U0001f600 日本語 über", "w" * 3000, *[r[1] for r in made_up_docs()[5:]]]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, _found string")
    found = pieces.encode_pieces(docs, path).orderBy("doc_id").collect()
    assert [r.decoded for r in found] == [t or "" for t in texts]
    for text, row in zip(texts, found, strict=True):
        words = pieces.SEGMENT.findall("▁" + text.replace("▁", pieces.LITERAL_MARK).replace(" ", "▁")) if text else []
        assert row.ids == [i for w in words for i in encoder.best_pieces(w)]


def test_lost_speaker_names_are_recovered(spark):
    turns = [(c, t, ("user", "assistant")[t % 2], "why?" if t % 2 == 0 else "because\nit is") for c in range(20) for t in range(4)]
    model = chat.fit(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    # an invented chat
    text = "Human: why?\nAI: because\nit is\nwhy?\nAI: because\nit is"
    assert [r for r, _ in chat.parse_transcript(text, model)] == ["user", "assistant", "user", "assistant"]
    assert chat.parse_transcript("", model) == []


def test_blank_lines_between_turns_show_where_a_lost_name_was(spark):
    turns = [(c, t, ("user", "assistant")[t % 2], "one\ntwo\nthree\nfour") for c in range(20) for t in range(6)]
    model = chat.fit(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    # an invented chat whose fourth turn has lost its name
    names = ["User: ", "AI: ", "User: ", "", "User: ", "AI: "]
    text = "\n\n".join(name + "one\ntwo\nthree\nfour" for name in names)
    assert chat.parse_transcript(text, model) == [(role, said) for _, _, role, said in turns[:6]]
