"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline


def test_texts_without_any_known_language_stay(spark):
    rows = [(1, "the cat", None), (2, "12 !", None), (3, None, None), (4, "", None), (5, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unreadable(spark, docs, "")
    assert sorted(kept.collect()) == [rows[0], rows[4]]


def test_copies_are_dropped_by_id_and_text(spark):
    rows = [
        (None, "only here"), (None, "also alone"), (None, "twice"), (None, "twice"),
        (1, "shared"), (2, "shared"), (1, "own text"), (3, "same row"), (3, "same row"), (None, "same row"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text, r.doc_id) for r in corpus_pipeline.drop_copies(spark, docs, "").collect())
    assert kept == [
        ("also alone", None), ("only here", None), ("own text", 1), ("same row", 3), ("shared", 2), ("twice", None),
    ]


def test_near_copies_are_dropped_by_id_and_text(spark):
    def text(topic, end=""):
        return " ".join(f"{topic}{i}" for i in range(60)) + end

    rows = [
        (None, text("a")), (None, text("b")), (None, text("b", " more")),  # no ids
        (5, text("c")), (1, text("c", " more")), (5, text("d")),  # one row of id 5 is a near copy
        (7, text("e")), (7, text("e", " more")), (7, text("e").upper()),  # near copies with one id
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.text[0].lower(), r.doc_id) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept) == [("a", None), ("b", None), ("c", 1), ("d", 5), ("e", 7)]
