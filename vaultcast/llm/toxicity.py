"""Find toxic passages as the highest-scoring runs of words, and score documents by them.

Every word has a log-odds score: how much more of the toxic documents use it than of the
others, drawn towards no difference by a Dirichlet prior. A passage is a run of words that
scores higher than any run around it. Long texts reach high scores by chance more often,
so a passage is judged by extreme-value statistics of its text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultcast.llm.classifier_data import is_held_out, labelled
from vaultcast.llm.tables import broadcast_if_small, written
from vaultcast.llm.text_arrays import LOWER, Texts, byte_sequence, byte_table, lists, map_texts

#: Words are counted by hash in so many buckets, which bounds the model whatever the vocabulary.
BUCKETS = 1 << 22

#: Weight of the prior, in documents, and standard errors by which a word must differ to count.
PRIOR, MIN_DEVIATIONS = 100.0, 4.0

#: What a word without a meaning for toxicity takes from the score of a passage.
DRIFT = 0.1

#: Words of fewer labelled documents never differ for sure and are left out of the counts.
MIN_DOCUMENTS = 3

#: Evidence of a text in which no word speaks for toxicity.
NO_EVIDENCE = -10.0

#: Passages expected by chance less often than this in a text of the same length are reported.
MAX_EXPECTED = 0.01

#: Scores from here on predict a toxic document.
THRESHOLD = 0.3

_WORD = byte_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word of all texts, and the number of words of each text."""
    texts = Texts(column)
    low = LOWER[texts.bytes]
    starts, ends = texts.spans(_WORD[low])
    buckets = (byte_sequence(low).hashes(starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, texts.per_text(texts.rows(starts))


def best_runs(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs, as start, end and score, in one pass.

    Runs are kept with the sums before and after them. A new one joins an earlier run that
    starts lower and ends lower; ``lower`` leads from a run to the last one that starts lower.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores, dtype=float)))
    runs: list[tuple[int, int, float, float]] = []
    lower: list[int] = []
    for position in np.flatnonzero(scores > 0):
        start, end = int(position), int(position) + 1
        before, after = float(sums[start]), float(sums[end])
        while True:
            other = len(runs) - 1
            while other >= 0 and runs[other][2] >= before:
                other = lower[other]
            if other < 0 or runs[other][3] >= after:
                runs.append((start, end, before, after))
                lower.append(other)
                break
            start, before = runs[other][0], runs[other][2]
            del runs[other:], lower[other:]
    return [(start, end, after - before) for start, end, before, after in runs]


@dataclass
class ToxicityModel:
    """Word scores by bucket, the decay of chance scores, and the calibration of evidence."""

    scores: np.ndarray
    decay: float
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, buckets: np.ndarray) -> list[tuple[int, int, float]]:
        """Runs of a text with their evidence, the negative log of how many such runs chance would give."""
        margin = np.log(len(buckets)) if len(buckets) else 0.0
        return [(start, end, self.decay * score - margin) for start, end, score in best_runs(self.scores[buckets])]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * evidence + self.offset)))


def word_scores(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Log-odds of buckets from the numbers of toxic and other documents that use them."""
    prior = PRIOR * (toxic + other + 0.01) / (n_toxic + n_other + 1)
    a, b = toxic + prior, other + prior
    odds = np.log(a / (n_toxic + PRIOR + 1 - np.minimum(a, n_toxic + PRIOR))) - np.log(
        b / (n_other + PRIOR + 1 - np.minimum(b, n_other + PRIOR))
    )
    sure = np.maximum(0, np.abs(odds) - MIN_DEVIATIONS * np.sqrt(1 / a + 1 / b))
    return (np.sign(odds) * sure - DRIFT).astype(np.float32)


def chance_decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """Rate at which high scores get rarer in texts that draw words with ``weights``."""
    weights = weights / weights.sum()
    low, high = 0.0, 1.0
    values, kind = np.unique(scores, return_inverse=True)
    weights = np.bincount(kind, weights)
    excess = lambda rate: float((weights * np.exp(np.minimum(rate * values, 500))).sum()) - 1
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled evidence, by Newton steps."""
    inputs = np.column_stack((evidence, np.ones(len(evidence))))
    weights = np.zeros(2)
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        spread = expected * (1 - expected)
        curvature = inputs.T @ (inputs * spread[:, None]) + 1e-3 * np.eye(2)
        weights += np.linalg.solve(curvature, inputs.T @ (labels - expected) - 1e-3 * weights)
    return float(weights[0]), float(weights[1])


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the column ``toxic`` of labelled documents; see ``labelled`` for which take part.

    Copies count once. Without labels every document scores 0.5 or less.
    """

    def distinct(column: pa.Array) -> list[pa.Array]:
        buckets, counts = word_buckets(column)
        pairs = np.unique(np.repeat(np.arange(len(counts)), counts) * BUCKETS + buckets)
        return [lists(pairs % BUCKETS, np.bincount(pairs // BUCKETS, minlength=len(counts)))]

    chosen = labelled(documents, labels, "toxic")
    hashed = chosen.withColumn("content", F.xxhash64("text"))
    # Only ids and hashes are shuffled to find copies. Rows that repeat an id and its text share one count.
    originals = written(
        hashed.groupBy("content", "label", "doc_id")
        .agg((1 / F.count("*")).alias("share"))
        .groupBy("content", "label")
        .agg(F.min(F.struct("doc_id", "share")).alias("first"))
        .select("content", "label", "first.*")
    )
    sizes = dict(originals.groupBy("label").count().collect())
    unique = hashed.join(broadcast_if_small(originals), ["content", "label", "doc_id"])
    counts = (
        map_texts(unique, distinct, "buckets array<long>", ("label", "share"))
        .select("kept.*", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.round(F.sum(F.col("label") * F.col("share"))).alias("toxic"),
            F.round(F.sum("share")).alias("documents"),
        )
        .filter(F.col("documents") >= MIN_DOCUMENTS)
        .toPandas()
    )
    toxic, other = np.zeros(BUCKETS), np.zeros(BUCKETS)
    toxic[counts["bucket"]] = counts["toxic"]
    other[counts["bucket"]] = counts["documents"] - counts["toxic"]
    scores = word_scores(toxic, other, sizes.get(1, 0), sizes.get(0, 0))
    model = ToxicityModel(scores, chance_decay(scores, other + 0.01))
    evidence = find_passages(chosen, model, ("label",)).select("kept.label", "evidence").toPandas()
    model.slope, model.offset = calibrate(evidence["evidence"].to_numpy(float), evidence["label"].to_numpy(float))
    return model


def find_passages(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Toxic passages of every document.

    Result: ``kept`` (struct of the columns in ``keep``), ``evidence`` of the strongest passage,
    ``score`` (0 to 1) and ``passages``: word numbers ``first`` and ``last`` with the evidence of each
    passage that chance would hardly give. A text without words, or null, has none.
    """
    span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("evidence", pa.float64())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def apply(column: pa.Array) -> list[pa.Array]:
        model = shared.value
        buckets, counts = word_buckets(column)
        ends = np.cumsum(counts)
        evidence, significant = np.zeros(len(counts)), []
        for number, end in enumerate(ends):
            found = model.passages(buckets[end - counts[number] : end])
            evidence[number] = max((strength for *_, strength in found), default=NO_EVIDENCE)
            significant.append(
                [
                    {"first": start, "last": stop - 1, "evidence": strength}
                    for start, stop, strength in found
                    if strength >= -np.log(MAX_EXPECTED)
                ]
            )
        return [pa.array(evidence), pa.array(model.probability(evidence)), pa.array(significant, pa.list_(span))]

    fields = "evidence double, score double, passages array<struct<first: long, last: long, evidence: double>>"
    return map_texts(documents, apply, fields, keep)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the folder, learned from its labels.

    One row for each document: ``doc_id``, ``held_out`` (its label took no part), ``score``,
    ``predicted`` and ``passages``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return find_passages(documents, model).select(
        "kept.doc_id",
        is_held_out("kept.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )
