"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last return the
columns that came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm import exact, language, near_text, packing, toxicity
from storefold.llm.tables import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.3 or more."""
    lexicon = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, lexicon).where("score < 0.3").select(docs.columns)


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters; a text in several known languages stays."""
    found = language.label_languages(docs, language.fit(docs))
    # without any labelled text to learn from, every language is unknown
    return found.where((F.col("lang_pred") != "und") | F.col("text").rlike(r"\p{L}")).select(docs.columns)


def _keep(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text were kept; of rows that repeat both, one. A missing id is like any other."""
    chosen = decided.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept_sha256"))
    marked = docs.withColumn("_sha256", exact.text_sha256())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha256") == F.col("_kept_sha256"))
    kept = marked.join(chosen, same, "left_semi")
    if not chosen.groupBy("_id", "_kept_sha256").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "_sha256"])
    return kept.select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts keep the document with the largest id."""
    return _keep(docs, written(exact.copies(docs), "copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar texts (five-word shingles, similarity 0.8) keep the smallest id."""
    return _keep(docs, written(near_text.near_duplicates(docs), "near-copies"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, packing.tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
