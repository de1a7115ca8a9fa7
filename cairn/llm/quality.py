"""Text quality scores from an additive model with pairwise interactions.

Every feature of a text has a lookup table of score contributions over its
value bins, and a few pairs of features have a two-way table. Training cycles
through the features, growing one shallow tree on one feature (or pair) at a
time and adding it to that table. A score is a sum of table entries, so it can
be read off and explained feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.boosting import BINS, binned, cut_points, grow, sigmoid
from cairn.llm.common import bounded_sample, ready, stored

FEATURES = ["log_words", "word_length", "distinct_words", "repeats_in_row", "top_line", "line_words",
            "pipes", "symbols", "digits", "capitals", "sentence_ends", "wide_characters", "brackets"]
RATE, ROUNDS, PAIR_ROUNDS, PAIRS = 0.15, 60, 30, 6


def _mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


CLASSES = [_mask("|"), _mask("#$%&*@^~<>=_"), _mask("0123456789"), _mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _mask(".!?"),
           np.arange(256) > 127, _mask("{}[]()")]


def text_features(text: str | None) -> list[float]:
    """Shape of a whole text as numbers; a text without words gives zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [x for x in raw.split(b"\n") if x]
    n = len(words)
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return [float(np.log1p(n)), len(raw) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            1 - len(set(lines)) / len(lines), float(np.log1p(n / len(lines))),
            *(float(bytes_[m].sum()) / n for m in CLASSES)]


@dataclass
class AdditiveModel:
    """Borders of the value bins, one table per feature, two-way tables for some pairs."""

    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = binned(values, self.cuts)
        total = self.base + self.tables[np.arange(len(self.cuts)), bins].sum(axis=1)
        for (i, j), table in self.pairs.items():
            total = total + table[bins[:, i], bins[:, j]]
        return sigmoid(total)


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to 0/1 labels; without rows, or with one class only, the model is constant."""
    n = values.shape[1]
    cuts, rate = cut_points(values), (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(rate / (1 - rate))), cuts, np.zeros((n, BINS)), {})
    if len(set(labels.tolist())) < 2:
        return model
    bins = binned(values, cuts)
    total = np.full(len(labels), model.base)
    grid = np.repeat(np.arange(BINS)[:, None], n, axis=1)

    def step(columns, depth, table, cells):
        p = sigmoid(total)
        tree = grow(bins, p - labels, p * (1 - p), columns, depth)
        change, move = np.zeros(len(cells)), np.zeros(len(labels))
        tree.apply(cells, change, np.arange(len(cells)))
        tree.apply(bins, move, np.arange(len(labels)))
        total[:] += RATE * move
        table += RATE * change.reshape(table.shape)

    for _ in range(ROUNDS):
        for c in range(n):
            step([c], 2, model.tables[c], grid)
    p = sigmoid(total)
    coarse, rest = bins // 4, p - labels

    def strength(pair):
        cell = coarse[:, pair[0]] * BINS + coarse[:, pair[1]]
        return (np.bincount(cell, rest) ** 2 / (np.bincount(cell, p * (1 - p)) + 5)).sum()

    for i, j in sorted(combinations(range(n), 2), key=strength, reverse=True)[:PAIRS]:
        model.pairs[i, j] = np.zeros((BINS, BINS))
    cells = np.zeros((BINS * BINS, n), int)
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            cells[:, i], cells[:, j] = np.divmod(np.arange(BINS * BINS), BINS)
            step([i, j], 3, table, cells)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, train: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality", sample_rows: int = 20_000) -> DataFrame:
    """Quality score of every row of ``docs``, learnt from ``labels``.

    ``labels`` has the id and a 0/1 column; ``train`` (an expression on
    doc_id) limits the rows to learn from, of which a fixed pseudo-random
    choice of at most ``sample_rows`` is used. Only the shape of the text is
    an input. Returns doc_id, score (0 to 1) and predicted (1 from 0.5 up),
    one row per input row, also for null or empty texts and null ids. Without
    any usable label every score is 0.5.
    """
    shape = ", ".join(f"{c} double" for c in FEATURES)

    @F.pandas_udf(shape)
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_features(t) for t in texts], columns=FEATURES)

    rows = stored(ready(docs).select(F.col(id_col).alias("doc_id"), features(F.col(text_col)).alias("f")))
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("mark")).where("mark IN (0, 1)")
    labelled = rows.join(marks.where(train) if train is not None else marks, "doc_id")
    chosen = bounded_sample(labelled, sample_rows, "doc_id").select("f.*", "mark").toPandas()
    chosen = chosen.sort_values([*FEATURES, "mark"])
    model = fit(chosen[FEATURES].to_numpy(float), chosen["mark"].to_numpy(float))

    @F.pandas_udf("double")
    def score(values: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(values[FEATURES].to_numpy(float)))

    return rows.select("doc_id", score("f").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
