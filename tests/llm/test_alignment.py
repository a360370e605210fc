"""Token alignment of small made-up texts, against both libraries and plain loops; perfect hashing of random keys."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from storefold.llm import alignment, packing, perfect_hash

DOCS = "doc_id long, text string, groups string, n_a string"  # the last two clash with result columns
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a\n  b", "a \n b ", "x\n \n y", "\n ", "\t \t", "it's 12,5 <|endoftext|> </s> <s>",
    "a▁b", "▁", "é́ \U0001f600‍\U0001f600 ￮", "\x00 \x1c \x1d x\x85 y\xa0 z　   q", "\r\n;\r\n );\r x", "ﬁ ① Ａ", "word " * 3000, "w" * 5000,
]


def byte_tokens():
    """Bytes of each id of both tokenizers."""
    a = Tokenizer.from_file(packing.tokenizer_file())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=packing.tokenizer_file("piece_bpe_32k.model"))
    printable, other, char = set(ByteLevel.alphabet()), 256, {}
    for i in range(256):
        if chr(i) in printable:
            char[chr(i)] = i
        else:
            char[chr(other)], other = i, other + 1
    a_bytes = lambda i: bytes(char[c] for c in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    return a, b, a_bytes, b_bytes


def spans(tokens, length):
    at, out = 0, []
    for t in tokens:
        out.append((t, at, at := at + len(length(t))))
    return out


def brute_force(texts):
    a, b, a_bytes, b_bytes = byte_tokens()
    docs, counts = [], Counter()
    for text in texts:
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if b"".join(map(a_bytes, x)) != (" " + (text or "")).encode() or b"".join(map(b_bytes, y)) != (" " + (text or "")).encode():
            x, y = [], []
        x, y = spans(x, a_bytes), spans(y, b_bytes)
        cuts = sorted({e for *_, e in x} & {e for *_, e in y})
        groups = [
            ",".join(str(t) for t, _, e in x if low < e <= high) + "|" + ",".join(str(t) for t, _, e in y if low < e <= high)
            for low, high in zip([0, *cuts], cuts)
        ]
        links, k = [], 0
        for t, s, e in x:
            while k < len(y) and y[k][2] <= s:
                k += 1
            m = k
            while m < len(y) and y[m][1] < e:
                links.append((t, y[m][0]))
                m += 1
        counts.update(links)
        docs.append((len(x), len(y), groups, links))
    best = Counter()
    for (_, u), n in counts.items():
        best[u] = max(best[u], n)
    return [
        (x, y, len(g), len(l), sum(counts[p] == best[p[1]] for p in l), sum(counts[p] for p in l),
         hashlib.sha256(";".join(g).encode()).hexdigest() if x else "")
        for x, y, g, l in docs
    ]


def made_up_texts():
    rng = random.Random(2)
    words = ["the", "The", "über", "x1", "it's", "\n", "\t", "", "", "...", "日本", "tokenizer", "a\nb", "\x1c", "\xa0"]
    return [*ODD, *["".join(rng.choice(words) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 40))) for _ in range(300)]]


@pytest.mark.parametrize("small", [False, True])
def test_equal_to_the_libraries(spark, monkeypatch, small):
    if small:  # words are forgotten, and counts are looked up in several passes
        for name, value in (("MEMORY_WORDS", 20), ("CHUNK_CHARACTERS", 100), ("BUCKET_PAIRS", 50), ("PAIRS_AT_ONCE", 150), ("BLOCK_COUNTS", 20)):
            monkeypatch.setattr(alignment, name, value)
    texts = made_up_texts()[: 120 if small else None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(3)
    found = alignment.align_tokens(docs, packing.tokenizer_file(), packing.tokenizer_file("piece_bpe_32k.model")).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == brute_force(texts)


def test_no_texts(spark):
    paths = packing.tokenizer_file(), packing.tokenizer_file("piece_bpe_32k.model")
    assert alignment.align_tokens(spark.createDataFrame([], DOCS), *paths).collect() == []
    found = alignment.align_tokens(spark.createDataFrame([(None, None, "", ""), (1, "", "", "")], DOCS), *paths).collect()
    assert {tuple(r)[1:] for r in found} == {(0, 0, 0, 0, 0, 0, "")}


def test_numbers_are_gapless_and_unknown_keys_are_told_apart():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 20_000))
    known, unknown = keys[::2], keys[1::2]
    bucket = perfect_hash.mix(known, 0) % 7
    parts = [(i, *perfect_hash.build(known[bucket == i])) for i in range(7)]
    numbering = perfect_hash.Numbering.join(
        7, [p[0] for p in parts], [p[1] for p in parts], [p[2].tobytes() for p in parts], [p[3].astype("<i8").tobytes() for p in parts]
    )
    assert sorted(numbering.find(known)) == list(range(len(known)))
    assert (numbering.find(unknown) == -1).all()
