"""Speaker roles of chat transcripts, recovered by a hidden Markov model.

The hidden states are the roles, and each line shows its speaker marker, if it
has one, and some features of its text. How roles follow one another and what
their lines look like is counted from all lines whose marker names a role; how
far markers can be trusted is a parameter. The Viterbi path gives every line its
role, and the line is written out in one canonical form.

A conversation of any length is decoded in pieces: each piece yields the best
score between any two roles at its ends, the best roles at the ends follow from
these few numbers, and then each piece is decoded between its ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.storage import stored
from kontor.sources.tables import read_table

ROLES = ("system", "user", "assistant")
# Other names that speakers go by.
MARKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
}
TRUST = 0.98  # chance that a marker names the true role
PIECE = 1_000  # turns of a conversation that are decoded together


def marked_role(role: Column, text: Column) -> Column:
    """The role that a line's marker names: the speaker's column, else ``Name:`` before the text."""
    before = F.regexp_extract(text, r"^\s*[\[<*]*([A-Za-z]{1,12})[\]>*]*\s*:", 1)
    found = F.lit(None).cast("string")
    for spoken in (before, role):
        name = F.lower(F.trim(spoken))
        for canonical, names in MARKERS.items():
            found = F.when(name.isin(*names), canonical).otherwise(found)
    return found


def bare_text(text: Column) -> Column:
    """The text without a marker in front."""
    names = "|".join(name for names in MARKERS.values() for name in names)
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"^(?i)\s*[\[<*]*({names})[\]>*]*\s*:[\]>*]*\s*", "")


def line_features(text: Column) -> Column:
    """Length in powers of four, whether it asks, and whether it has several lines."""
    return F.concat_ws(
        " ", F.floor(F.log2(F.length(text) + 1) / 2).cast("string"),
        F.when(F.endswith(F.rtrim(text), F.lit("?")), "asks"), F.when(F.contains(text, F.lit("\n")), "long"))


def learned(lines: DataFrame) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Log chances of each role after each role, or at the start (last row), and of each feature under each role."""
    near = Window.partitionBy("conv_id", "piece").orderBy("turn", "text", "role")
    pairs = lines.withColumns({"before": F.lag("marked").over(near), "place": F.row_number().over(near)}).where(
        "marked is not null and (before is not null or place = 1 and piece = 0)")
    steps = np.ones((len(ROLES) + 1, len(ROLES)))
    for before, role, count in pairs.groupBy("before", "marked").count().collect():
        steps[ROLES.index(before) if before else -1, ROLES.index(role)] += count
    looks: dict[str, np.ndarray] = {}
    for role, feature, count in lines.where("marked is not null").groupBy("marked", "feature").count().collect():
        looks.setdefault(feature, np.ones(len(ROLES)))[ROLES.index(role)] += count
    total = sum(looks.values(), np.ones(len(ROLES)))
    return np.log(steps / steps.sum(axis=1, keepdims=True)), {feature: np.log(x / total) for feature, x in looks.items()}


def evidence(rows: pd.DataFrame, looks: dict[str, np.ndarray]) -> np.ndarray:
    """Log chance of what each line shows, under each role."""
    unseen = np.zeros(len(ROLES))
    found = np.stack([looks.get(x, unseen) for x in rows["feature"]])
    other = np.log((1 - TRUST) / (len(ROLES) - 1))
    for k, role in enumerate(rows["marked"]):
        if role in ROLES:
            found[k] += other
            found[k, ROLES.index(role)] += np.log(TRUST) - other
    return found


def in_order(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(["turn", "text", "role"], kind="stable").reset_index(drop=True)


def best_path(first: np.ndarray, seen: np.ndarray, steps: np.ndarray, leave: int | None = None) -> list[int]:
    """Viterbi path: ``first`` scores the roles of the first line, ``leave`` fixes the last one's."""
    scores, back = first + seen[0], []
    for x in seen[1:]:
        through = scores[:, None] + steps
        back.append(through.argmax(axis=0))
        scores = through.max(axis=0) + x
    path = [int(scores.argmax()) if leave is None else leave]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def piece_ends(lines: DataFrame, chances: np.ndarray, looks: dict[str, np.ndarray]) -> DataFrame:
    """Roles before and at the end of each piece, for conversations of several pieces."""
    start, steps = len(ROLES), chances[:-1]

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        """The best score from each role before a piece, or the start, to each role at its end."""
        seen = evidence(in_order(rows), looks)
        best = chances + seen[0]
        for x in seen[1:]:
            best = (best[:, :, None] + steps[None]).max(axis=1) + x
        return pd.DataFrame({"conv_id": rows["conv_id"].iloc[:1], "piece": rows["piece"].iloc[:1], "span": [best.ravel()]})

    def ends(rows: pd.DataFrame) -> pd.DataFrame:
        """One row per piece comes in here, so even a huge conversation is small."""
        rows = rows.sort_values("piece").reset_index(drop=True)
        spans = [np.asarray(x).reshape(len(ROLES) + 1, -1) for x in rows["span"]]
        scores, back = spans[0][start], []
        for span in spans[1:]:
            through = scores[:, None] + span[:start]
            back.append(through.argmax(axis=0))
            scores = through.max(axis=0)
        path = [int(scores.argmax())]
        for came in reversed(back):
            path.append(int(came[path[-1]]))
        path = path[::-1]
        return pd.DataFrame({"conv_id": rows["conv_id"], "piece": rows["piece"], "enter": [start, *path[:-1]], "leave": path})

    kind = lines.schema["conv_id"].dataType.simpleString()
    several = lines.groupBy("conv_id").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a < b").select(
        F.col("conv_id").alias("several"))
    return lines.join(several, F.equal_null("conv_id", "several"), "left_semi").groupBy("conv_id", "piece").applyInPandas(
        spans, f"conv_id {kind}, piece long, span array<double>").groupBy("conv_id").applyInPandas(
        ends, f"conv_id {kind}, piece long, enter int, leave int")


def parse_transcripts(lines: DataFrame) -> DataFrame:
    """The role of every line and its canonical form.

    Reads ``conv_id``, ``turn``, ``role`` (the marker beside the line; may be null
    or unknown) and ``text``, which may start with a marker itself. Returns
    ``conv_id``, ``turn``, ``role`` as found, and ``rendered``, one row per row of
    ``lines``.

    Lines with equal turns are ordered by text, null turns come last, and rows
    with a null ``conv_id`` form one conversation. A null text renders as an empty
    one. Without any marker in the whole table nothing tells the roles apart, and
    all lines get the first one. An empty table gives an empty table.
    """
    lines = stored(lines.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").select(
        "conv_id", "turn", "role", bare_text(F.col("text")).alias("text"),
        F.floor(F.coalesce("turn", F.lit(2**62)) / PIECE).cast("long").alias("piece"),
        marked_role(F.col("role"), F.col("text")).alias("marked"),
        line_features(bare_text(F.col("text"))).alias("feature")), "transcript_lines")
    chances, looks = learned(lines)

    def decode(rows: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        rows = in_order(rows)
        enter, leave = (int(ends["enter"][0]), int(ends["leave"][0])) if len(ends) else (len(ROLES), None)
        path = best_path(chances[enter], evidence(rows, looks), chances[:-1], leave)
        return pd.DataFrame({"conv_id": rows["conv_id"], "turn": rows["turn"], "role": [ROLES[k] for k in path],
                             "text": rows["text"]})

    kind = lines.schema["conv_id"].dataType.simpleString()
    found = lines.groupBy("conv_id", "piece").cogroup(piece_ends(lines, chances, looks).groupBy(
        "conv_id", "piece")).applyInPandas(decode, f"conv_id {kind}, turn long, role string, text string")
    return found.select("conv_id", "turn", "role", F.concat(
        F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>")).alias("rendered"))


def chat_turns(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with their speakers' roles in canonical form."""
    return parse_transcripts(read_table(spark, root, "conversations"))
