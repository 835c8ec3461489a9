"""Score text quality with a generalised additive model of lookup tables.

The model adds up one table for each feature and one for each pair of features that
interact. Cyclic boosting fits them: every step visits the features in turn and corrects
a table a little by what the others leave unexplained. A score is then a sum of table entries at
the document's bins, computed for whole batches at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultcast.llm.classifier_data import is_held_out, labelled
from vaultcast.llm.quality_rules import measure
from vaultcast.llm.text_arrays import NOT_SPACE, Texts, byte_table, map_texts

#: Bins of a feature, boosting turns, share of each correction that is taken, and rows that a bin needs.
BINS, TURNS, RATE, MIN_ROWS = 24, 200, 0.2, 20

#: Pairs of features with a table of their own, and bins of each feature there.
PAIRS, PAIR_BINS = 4, 6

#: Scores from here on predict good quality.
THRESHOLD = 0.7

FEATURES = (
    "log_words",
    "word_length",
    "symbol_share",
    "repeated_share",
    "repeated_lines",
    "upper_share",
    "digit_share",
    "mark_share",
    "loud_share",
    "line_length",
)

_UPPER = byte_table(lambda b: 65 <= b <= 90)
_DIGIT = byte_table(lambda b: 48 <= b <= 57)
_MARK = byte_table(lambda b: b in b".,;:'\"-()")
_LOUD = byte_table(lambda b: b in b"!?")


def features(column: pa.Array) -> np.ndarray:
    """Matrix of the FEATURES of texts; all are 0 for an empty text."""
    measures = measure(column)
    as_floats = lambda counts: counts.to_numpy().astype(float)
    words, characters, symbols = map(as_floats, (measures.n_words, measures.word_chars, measures.n_symbols))
    repeated_lines, repeated = as_floats(measures.n_dup_lines), as_floats(measures.n_repeat_words)
    texts = Texts(column)
    count = lambda table: np.diff(np.concatenate(([0], np.cumsum(table[texts.bytes])))[texts.offsets]).astype(float)
    some, letters = np.maximum(words, 1), np.maximum(count(NOT_SPACE), 1)
    n_lines = np.diff(measures.lines.offsets.to_numpy()) + repeated_lines
    return np.column_stack(
        (
            np.log1p(words),
            characters / some,
            symbols / some,
            repeated / some,
            repeated_lines / np.maximum(n_lines, 1),
            count(_UPPER) / letters,
            count(_DIGIT) / letters,
            count(_MARK) / some,
            count(_LOUD) / some,
            words / np.maximum(n_lines, 1),
        )
    )


@dataclass
class AdditiveModel:
    """Tables of log-odds by bin, for features and for pairs of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.base)
        for column, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, values[:, column], side="right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            rows = np.searchsorted(self.pair_edges[a], values[:, a], side="right")
            total += table[rows * PAIR_BINS + np.searchsorted(self.pair_edges[b], values[:, b], side="right")]
        return total

    def scores(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(values)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_split(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Step of a tree with one split over ordered bins, as a value for each bin."""
    g, w, n = np.cumsum(gradient), np.cumsum(weight), np.cumsum(rows)
    left, right = g[:-1] / (w[:-1] + 1), (g[-1] - g[:-1]) / (w[-1] - w[:-1] + 1)
    gain = np.where((n[:-1] >= MIN_ROWS) & (n[-1] - n[:-1] >= MIN_ROWS), g[:-1] * left + (g[-1] - g[:-1]) * right, -1)
    if not len(gain) or gain.max() <= 0:
        return np.zeros(len(gradient))
    at = int(gain.argmax())
    return np.where(np.arange(len(gradient)) <= at, left[at], right[at])


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the single-feature tables, then tables for the pairs that explain most of the rest."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), [], [], [], [], [])
    if not len(labels):
        empty = [np.zeros(0)] * len(FEATURES)
        return AdditiveModel(0.0, empty, [np.zeros(1)] * len(FEATURES), empty, [], [])
    columns = range(values.shape[1])
    model.edges = [_edges(values[:, column], BINS) for column in columns]
    model.pair_edges = [_edges(values[:, column], PAIR_BINS) for column in columns]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    bins = [np.searchsorted(model.edges[column], values[:, column], side="right") for column in columns]
    total = np.full(len(labels), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        expected = 1 / (1 + np.exp(-total))
        return labels - expected, expected * (1 - expected)

    for _ in range(TURNS):
        for column in columns:
            left, weight = residuals()
            size = len(model.tables[column])
            step = RATE * _best_split(
                np.bincount(bins[column], left, size),
                np.bincount(bins[column], weight, size),
                np.bincount(bins[column], minlength=size),
            )
            model.tables[column] += step
            total += step[bins[column]]

    wide = [np.searchsorted(model.pair_edges[column], values[:, column], side="right") for column in columns]
    left, weight = residuals()
    cells = {(a, b): wide[a] * PAIR_BINS + wide[b] for a in columns for b in range(a)}
    size = PAIR_BINS * PAIR_BINS
    gain = {
        pair: float((np.bincount(cell, left, size) ** 2 / (np.bincount(cell, weight, size) + 1)).sum())
        for pair, cell in cells.items()
    }
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros(size) for _ in model.pairs]
    for _ in range(TURNS // 10):
        for pair, table in zip(model.pairs, model.pair_tables):
            left, weight = residuals()
            cell = cells[pair]
            step = RATE * np.bincount(cell, left, size) / (np.bincount(cell, weight, size) + MIN_ROWS)
            table += step
            total += step[cell]
    return model


def train(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Learn from the column ``quality`` of labelled documents; see ``labelled`` for which take part."""

    def apply(column: pa.Array) -> list[pa.Array]:
        return [pa.array(list(features(column)), pa.list_(pa.float64()))]

    rows = map_texts(labelled(documents, labels, "quality"), apply, "features array<double>", ("label",))
    table = rows.select("kept.label", "features").toPandas()
    return fit(np.array(table["features"].tolist()).reshape(-1, len(FEATURES)), table["label"].to_numpy(float))


def score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; a null text counts as empty."""
    apply = lambda column: [pa.array(model.scores(features(column)))]
    return map_texts(documents, apply, "score double").select("kept.doc_id", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the folder, learned from its labels.

    One row for each document: ``doc_id``, ``held_out`` (its label took no part), ``score``
    and ``predicted``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
