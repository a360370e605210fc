"""Toxicity by a weighted grammar over clauses.

A lexical transducer turns a clause's words into classes: insults, threats, targets,
negations, reported speech. Three small transducers then run over the classes side by
side and weigh each insult or threat: one knows whether a target was addressed, one
whether a negation is still in force, one whether somebody else's speech is reported.
A document's score joins the weights of its clauses.

The insults are learned: words and word beginnings that turn up behind many different
words in toxic texts and seldom in others. A passage that was copied many times
has the same neighbours everywhere, so copies teach nothing. Terms that clean texts use now
and then are doubtful: they count only by how densely a text is strewn with them.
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

from storefold.llm.folds import held_out
from storefold.llm.tables import in_chunks, read_table, with_fields, written

#: Function words that the grammar knows, in English, German, French and Spanish.
CLASSES = {
    "target": "you your yours he she him her they them these those du dich ihr euch sie er tu toi te vous il elle ils usted ustedes ellos ellas",
    "negation": "not no never without isn't aren't wasn't nicht kein keine nie niemals pas jamais sans nunca jamás sin",
    "report": "said says wrote called calls quoted claimed sagte sagt schrieb nannte dit disait appelé dijo dice escribió llamó",
    "threat": "kill hurt destroy punish beat töten verletzen umbringen tuer frapper matar golpear",
}
_CLASS = {word: kind for kind, words in CLASSES.items() for word in words.split()}
#: Weight of an insult without a target, and what the other transducers leave of a weight.
UNTARGETED, NEGATED, REPORTED = 0.85, 0.55, 0.7
#: Weight of a threat, which counts only with a target in its clause.
THREAT = 0.6
NEGATION_REACH = 4

LETTER = r"[^\W\d_]"
WORD = re.compile(f"{LETTER}+(?:'{LETTER}+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")
WHOLE = "$"  # marks a term that is a whole word
STEMS = range(4, 9)
#: A term needs so many different words before it, and this rate in toxic texts over that in clean ones.
LEAST, LIFT = 6, 8


class Lexicon(NamedTuple):
    """Learned terms: whole words, ending in ``$``, and word beginnings."""

    weights: dict[str, float]
    doubtful: frozenset[str] = frozenset()
    #: Doubtful terms for each word of toxic and of clean texts that have any; the share of toxic texts.
    toxic_rate: float = 0.02
    clean_rate: float = 0.002
    prior: float = 0.1

    def pattern(self) -> re.Pattern:
        """Finds words that the grammar must look at."""
        terms = sorted({*self.weights, *self.doubtful, *(t + WHOLE for t in CLASSES["threat"].split())})
        return re.compile(f"(?<!{LETTER})(?:" + "|".join(re.escape(t.rstrip(WHOLE)) + f"(?!{LETTER})" * t.endswith(WHOLE) for t in terms) + ")")

    def weight(self, word: str) -> float:
        return max((self.weights.get(t, 0.0) for t in _terms(word)), default=0.0)

    def is_doubtful(self, word: str) -> bool:
        return not self.doubtful.isdisjoint(_terms(word))

    def density_score(self, n_terms: float, n_words: int) -> float:
        """Probability of a toxic text, given its number of doubtful terms (a Poisson likelihood ratio)."""
        odds = n_terms * math.log(self.toxic_rate / self.clean_rate) - n_words * (self.toxic_rate - self.clean_rate)
        return 1 / (1 + math.exp(min(700, -odds - math.log(self.prior / (1 - self.prior)))))


def _terms(word: str) -> list[str]:
    return [word + WHOLE, *(word[:n] for n in STEMS if n <= len(word))] if len(word) > 2 else []


def _contexts(rows: DataFrame, only: set[str] | None = None) -> tuple[dict[str, int], int]:
    """How many different words stand before each term in ``text``, and the number of all words."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in in_chunks((rows.text for rows in batches), 100_000):
            seen, total = set(), 0
            for text in texts:
                words = WORD.findall(text.lower())
                total += len(words)
                seen.update((t, b) for b, w in zip(["", *words], words, strict=False) for t in _terms(w) if only is None or t in only)
            yield pd.DataFrame([("", str(total)), *seen], columns=["term", "before"])

    found = rows.select("text").mapInPandas(find, "term string, before string").groupBy("term")
    found = found.agg(F.count_distinct("before").alias("n"), F.sum(F.when(F.col("term") == "", F.col("before").cast("long"))).alias("words"))
    found = found.where(f"n >= {LEAST} or term = ''" if only is None else "true").toPandas()  # bounded by the labels used
    counts = dict(zip(found.term, found.n, strict=True))
    return {t: n for t, n in counts.items() if t}, int(found.words.max()) if len(found) else 0


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> Lexicon:
    """Learn insults from ``text`` of ``docs`` and ``toxic`` of ``labels``, joined by ``doc_id``.

    Uses at most ``max_rows`` labels, chosen by a hash of the id; a document with several
    labels is toxic if one says so, rows without label, id or text are passed over. Without toxic
    texts nothing is learned, and only threats count.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    learn = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    learn = written(learn.select("toxic", "text"), "labelled-texts")

    toxic, toxic_words = _contexts(learn.where("toxic = 1"))
    if not toxic:
        return Lexicon({})
    clean, clean_words = _contexts(learn.where("toxic = 0"), set(toxic))
    lift = {t: n / toxic_words / ((clean.get(t, 0) + 0.5) / (clean_words + 1)) for t, n in toxic.items()}
    terms = {t: toxic[t] for t in toxic if lift[t] >= LIFT}
    # of a word and its beginnings keep the longest that stands for nearly all of the shorter
    longer = Counter()
    for term, n in terms.items():
        for k in STEMS:
            if k < len(term):
                longer[term[:k]] = max(longer[term[:k]], n)
    own = {t for t, n in terms.items() if longer[t] < 0.9 * n}
    own = {t for t in own if not any(t[:k] in own for k in STEMS if k < len(t.rstrip(WHOLE)))}
    sure = {t: 1 - 1 / (1 + toxic[t]) for t in own if 100 * clean.get(t, 0) <= toxic[t]}
    lexicon = Lexicon(sure, frozenset(own - set(sure)))

    def densities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for toxic, text in zip(rows.toxic, rows.text, strict=True):
                words = WORD.findall(text.lower())
                found.append((toxic == 1, sum(map(lexicon.is_doubtful, words)), len(words)))
            yield pd.DataFrame(found, columns=["toxic", "n_terms", "n_words"])

    rates = learn.mapInPandas(densities, "toxic boolean, n_terms long, n_words long")
    some = F.col("n_terms") > 0
    rates = rates.groupBy("toxic").agg(
        F.count("*").alias("n"), (F.sum("n_terms") / F.sum(F.when(some, F.col("n_words")))).alias("rate")
    )
    rates = {r.toxic: r for r in rates.collect()}
    prior = rates[True].n / sum(r.n for r in rates.values())
    toxic_rate, clean_rate = (rates[k].rate or 0.0 if k in rates else 0.0 for k in (True, False))
    if toxic_rate <= clean_rate or not 0 < prior < 1:
        return Lexicon(sure)
    return Lexicon(sure, lexicon.doubtful, toxic_rate, max(clean_rate, toxic_rate / 100), prior)


def clause_weights(clause: str, lexicon: Lexicon) -> tuple[list[float], float]:
    """What all three transducers leave of the insults and threats of a lower-case clause, and of its doubtful terms."""
    words = WORD.findall(clause)
    kinds = [_CLASS.get(w, "") for w in words]
    targeted = "target" in kinds
    negated = 0  # words for which a negation still holds
    reported = False
    sure, doubtful = [], 0.0
    for word, kind in zip(words, kinds, strict=True):
        left = (NEGATED if negated else 1) * (REPORTED if reported else 1)
        weight = lexicon.weight(word) * (1.0 if targeted else UNTARGETED)
        if kind == "threat" and targeted:
            weight = max(weight, THREAT)
        if weight:
            sure.append(weight * left)
        elif lexicon.is_doubtful(word):
            doubtful += left
        negated = NEGATION_REACH if kind == "negation" else max(0, negated - 1)
        reported = reported or kind == "report"
    return sure, doubtful


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with the columns ``score`` and ``clauses`` added or replaced.

    ``score`` is from 0 to 1; null and empty texts have 0. ``clauses`` lists the clauses that count, as (``start``,
    ``end``, ``weight``) in characters of the lower-case text; one with doubtful terms only has weight 0.
    """
    docs = docs.drop("score", "clauses")

    def judge(text: str, pattern: re.Pattern) -> tuple[float, list[dict]]:
        text = text.lower()
        innocent, clauses, end, n_doubtful = 1.0, [], -1, 0.0
        for match in pattern.finditer(text):
            if match.start() < end:
                continue  # its clause is weighed already
            start = max(text.rfind(mark, max(end, 0), match.start()) for mark in ".!?;:\n") + 1
            stop = CLAUSE_END.search(text, match.end())
            start, end = max(start, end, 0), stop.start() if stop else len(text)
            weights, doubtful = clause_weights(text[start:end], lexicon)
            n_doubtful += doubtful
            if weights or doubtful:
                left = math.prod(1 - w for w in weights)
                innocent *= left
                clauses.append({"start": start, "end": end, "weight": 1 - left})
        if n_doubtful:
            innocent *= 1 - lexicon.density_score(n_doubtful, len(WORD.findall(text)))
        return 1 - innocent, clauses

    @F.pandas_udf("score double, clauses array<struct<start: int, end: int, weight: double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pattern = lexicon.pattern()
        for texts in in_chunks(batches):
            yield pd.DataFrame([judge(x or "", pattern) for x in texts], columns=["score", "clauses"])

    return with_fields(docs, score("text"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each of ``documents``, learned from the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    lexicon = fit(docs, read_table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    scored = score_toxicity(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), lexicon)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int")).drop("text")
