"""Recover who speaks in raw chat transcripts, and render them in one format.

A hidden Markov model runs over the lines of a transcript. Its states are the roles, each
with a first line of a turn and further lines. What it sees of a line is the speaker
marker in front, if any, and whether the line is long, asks, or follows a blank one. Viterbi finds the likeliest states,
so turns whose marker was lost get the role that fits between their neighbours.
The model is counted from transcripts with known roles. Whether turns begin after a blank line
is a habit of each transcript, so that is taken from its own marked lines.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.llm.tables import with_fields
from pyspark.sql.window import Window

ROLES = ("system", "user", "assistant")
#: Names that transcripts give the speakers.
MARKERS = {
    "system": "system instructions context",
    "user": "user human question q customer me",
    "assistant": "assistant ai bot answer a agent response",
}
_ROLE = {name: role for role, names in MARKERS.items() for name in names.split()}
MARKER = re.compile(r"\s*(?:#+\s*|\[|<\|?|\*\*)?(" + "|".join(_ROLE) + r")(?:\]|\|?>|\*\*)?\s*[:>\]]\s*", re.IGNORECASE)
#: Chance that a marker names another role than the speaker's, and that a first or a further line has one.
WRONG_MARKER, FIRST_MARKED, FURTHER_MARKED = 0.01, 0.8, 0.002
LONG_LINE = 80


def line_features(line: str, after_blank: bool) -> int:
    return (len(line) > LONG_LINE) + 2 * line.rstrip().endswith("?") + 4 * after_blank


class RoleModel(NamedTuple):
    """Log probabilities. States are 2 * role, and 1 more for further lines of a turn."""

    start: list[float]
    change: list[list[float]]
    features: list[list[float]]


def fit(turns: DataFrame) -> RoleModel:
    """Count a model from ``conv_id``, ``turn``, ``role`` and ``text``; unknown roles and null texts are passed over."""
    known = turns.where(F.col("role").isin(*ROLES) & F.col("text").isNotNull())
    before = F.lag("role").over(Window.partitionBy("conv_id").orderBy("turn"))
    pairs = known.select("role", before.alias("before")).groupBy("before", "role").count().collect()
    split = known.select("role", F.split("text", "\n").alias("all"))
    lines = split.select("role", "all", F.posexplode("all").alias("at", "line"))
    seen = lines.groupBy(
        "role",
        (F.col("at") > 0).alias("further"),
        (F.length("line") > LONG_LINE).alias("long"),
        F.rtrim("line").endswith("?").alias("asks"),
        F.coalesce(~F.get("all", F.col("at") - 1).rlike(r"\S"), F.lit(False)).alias("after_blank"),
    ).count().collect()
    index = {r: i for i, r in enumerate(ROLES)}
    start, follow = [1.0] * 3, [[1.0] * 3 for _ in ROLES]
    for r in pairs:
        (start if r.before is None else follow[index[r.before]])[index[r.role]] += r["count"]
    features = [[1.0] * 8 for _ in range(6)]
    for r in seen:
        # what stands before a turn is not known here
        for blank, share in ((r.after_blank, 1.0),) if r.further else ((0, 0.5), (1, 0.5)):
            features[2 * index[r.role] + r.further][r.long + 2 * r.asks + 4 * blank] += share * r["count"]
    n_lines = [[sum(features[2 * i + k]) for k in (0, 1)] for i in range(3)]
    change = []
    for state in range(6):
        role = state // 2
        more = n_lines[role][1] / sum(n_lines[role])
        row = [0.0] * 6
        for other in range(3):
            row[2 * other] = (1 - more) * follow[role][other] / sum(follow[role])
        row[2 * role + 1] = more
        change.append([math.log(x) if x else -math.inf for x in row])
    return RoleModel(
        [math.log(x / sum(start)) for x in start],
        change,
        [[math.log(x / sum(row)) for x in row] for row in features],
    )


def parse_transcript(text: str, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of each turn. Markers are taken off; an empty transcript has no turns."""
    lines = text.split("\n") if text.strip() else []
    best: list[float] = []
    back: list[list[int]] = []
    found = [MARKER.match(x) for x in lines]
    after_blank = [at > 0 and not lines[at - 1].strip() for at in range(len(lines))]
    habit = [blank for blank, marker in zip(after_blank[1:], found[1:], strict=True) if marker]
    spaced = (sum(habit) + 1) / (len(habit) + 2)  # share of turns that begin after a blank line
    for line, marker, blank in zip(lines, found, after_blank, strict=True):
        seen = line_features(line[marker.end() :] if marker else line, blank)
        named = _ROLE[marker[1].lower()] if marker else None
        own = []
        for state in range(6):
            marked = FURTHER_MARKED if state % 2 else FIRST_MARKED
            score = model.features[state][seen] + math.log(marked if marker else 1 - marked)
            if not state % 2:
                score += math.log(2 * (spaced if blank else 1 - spaced))
            if marker:
                score += math.log(1 - 2 * WRONG_MARKER if named == ROLES[state // 2] else WRONG_MARKER)
            own.append(score)
        if not best:
            best = [-math.inf if s % 2 else model.start[s // 2] + own[s] for s in range(6)]
            continue
        steps = [max(range(6), key=lambda a, s=s: best[a] + model.change[a][s]) for s in range(6)]
        best = [best[a] + model.change[a][s] + own[s] for s, a in enumerate(steps)]
        back.append(steps)
    if not lines:
        return []
    states = [max(range(6), key=best.__getitem__)]
    for steps in reversed(back):
        states.append(steps[states[-1]])
    turns: list[tuple[str, list[str]]] = []
    for line, marker, state in zip(lines, found, reversed(states), strict=True):
        if state % 2:
            turns[-1][1].append(line)
        else:
            turns.append((ROLES[state // 2], [line[marker.end() :] if marker else line]))
    return [(role, "\n".join(x).strip("\n")) for role, x in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """One format for all: a role header, the text and an end mark for each turn."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``transcripts`` with the columns ``turns`` and ``rendered`` added or replaced.

    Reads the column ``transcript``; null counts as empty, which has no turns and renders as empty text.
    """
    transcripts = transcripts.drop("turns", "rendered")

    @F.pandas_udf("turns array<struct<role: string, text: string>>, rendered string")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [parse_transcript(x or "", model) for x in texts]
            yield pd.DataFrame(
                {"turns": [[{"role": r, "text": t} for r, t in x] for x in found], "rendered": [render(x) for x in found]}
            )

    return with_fields(transcripts, parse("transcript"))
