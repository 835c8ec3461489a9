"""Reject documents that are short, repetitive or made of boilerplate of their host.

A line that many documents of one host share is boilerplate: a menu, a notice, a
footer. Lines are compared by hash, and a document left with little text once
its host's boilerplate is taken away is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultcast.llm.lines import Lines, is_copy
from vaultcast.llm.tables import broadcast_if_small, written
from vaultcast.llm.text_arrays import NOT_SPACE, Sequence64, Texts, byte_sequence, byte_table, lists, map_texts, mix

#: Fewest words of a document, and the largest percentage of them in repeated windows of so many words.
MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8

#: A line is frequent on a host if this many of its documents have it, whatever the host's size.
MIN_LINE_DOCUMENTS = 20

#: A document is depleted if less than this share of its words is left without frequent lines.
MIN_SHARE_LEFT = 0.3

_SYMBOL = byte_table(lambda b: b in b"#*$%&|<>")
_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content long, lines array<long>, line_words array<long>"
)


class Measures(NamedTuple):
    """The columns of _FIELDS for a run of texts, in that order."""

    n_words: pa.Array
    word_chars: pa.Array
    n_symbols: pa.Array
    n_dup_lines: pa.Array
    n_repeat_words: pa.Array
    content: pa.Array
    lines: pa.ListArray
    line_words: pa.ListArray


def _in_text(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that also tell texts apart."""
    return mix(hashes ^ mix(rows.astype(np.uint64) + np.uint64(1)))


def measure(column: pa.Array) -> Measures:
    """Word, symbol and repetition counts of texts, and a hash of the text, and its distinct lines."""
    texts = Texts(column)
    is_word = NOT_SPACE[texts.bytes]
    starts, ends = texts.spans(is_word)
    rows = texts.rows(starts)
    character = is_word & ((texts.bytes & 0xC0) != 0x80)
    sums = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks)))[texts.offsets]).astype(np.int64)

    raw = byte_sequence(texts.bytes)
    words = Sequence64(raw.hashes(starts, ends))
    first = np.arange(max(0, len(starts) - REPEAT_WINDOW + 1))
    first = first[rows[first] == rows[first + REPEAT_WINDOW - 1]]
    _, window, count = np.unique(
        _in_text(rows[first], words.hashes(first, first + REPEAT_WINDOW)), return_inverse=True, return_counts=True
    )
    repeated = first[count[window] > 1]
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + REPEAT_WINDOW, -1)
    covered = np.cumsum(change)[:-1] > 0

    lines = Lines(texts)
    exact = _in_text(lines.rows, raw.hashes(lines.starts, lines.ends))
    is_new = np.zeros(len(exact), bool)
    is_new[np.unique(exact, return_index=True)[1]] = True

    _, at, kind = np.unique(_in_text(lines.rows, lines.hashes), return_index=True, return_inverse=True)
    line_words = np.bincount(kind, lines.n_words, len(at)).astype(np.int64)
    order = np.argsort(at)
    at = at[order]
    per_text = texts.per_text(lines.rows[at])
    return Measures(
        n_words=pa.array(texts.per_text(rows)),
        word_chars=pa.array(sums(character)),
        n_symbols=pa.array(sums(_SYMBOL[texts.bytes])),
        n_dup_lines=pa.array(texts.per_text(lines.rows[~is_new])),
        n_repeat_words=pa.array(texts.per_text(rows[covered])),
        content=pa.array(raw.hashes(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)),
        lines=lists(lines.hashes[at].view(np.int64), per_text),
        line_words=lists(line_words[order], per_text),
    )


def frequent_words(documents: DataFrame) -> DataFrame:
    """Words in frequent lines for each text that has some: ``host``, ``text_hash`` and ``frequent_words``.

    Copies of one document are no boilerplate, so equal texts of a host count once. So do near
    copies (see ``is_copy``): those with the same longest shared line count as one.
    """
    measured = map_texts(documents, measure, _FIELDS, ("source",)).select(
        F.xxhash64("kept.source").alias("host"), "content", "n_words", "lines", "line_words"
    )
    lines = measured.select("host", "content", "n_words", F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
    shared = written(
        lines.groupBy("host", F.col("line.lines").alias("shared"))
        .count()
        .filter(F.col("count") >= MIN_LINE_DOCUMENTS)
        .select(F.col("host").alias("of"), "shared")
    )
    found = written(
        lines.join(broadcast_if_small(shared), (F.col("host") == F.col("of")) & (F.col("line.lines") == F.col("shared")))
        .groupBy("host", "content", "n_words")
        .agg(F.collect_set(F.struct("line.line_words", "line.lines")).alias("found"))
    )
    words = F.aggregate("found", F.lit(0).cast("long"), lambda total, line: total + line["line_words"])
    origin = F.when(is_copy(F.col("n_words"), words), F.array_max("found")["lines"]).otherwise(F.col("content"))
    placed = found.select("host", "content", origin.alias("origin"), F.explode("found").alias("line")).select(
        "host", "content", "origin", "line.*"
    )
    frequent = written(
        placed.groupBy("host", "lines")
        .agg(F.countDistinct("origin").alias("documents"))
        .filter(F.col("documents") >= MIN_LINE_DOCUMENTS)
        .select("host", "lines")
    )
    return (
        placed.join(broadcast_if_small(frequent), ["host", "lines"])
        .groupBy("host", F.col("content").alias("text_hash"))
        .agg(F.sum("line_words").alias("frequent_words"))
    )


def judge(documents: DataFrame, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """Measures and verdict of every document, which needs the columns ``text`` and ``source`` (its host).

    Result: ``kept`` (struct of the columns in ``keep``), the five counts, ``words_left``
    without frequent lines, ``base_failed`` and ``passed``. A null text has no words and
    fails. Documents without a source form a host of their own.
    """
    measured = map_texts(documents, measure, _FIELDS, keep)
    frequent = broadcast_if_small(written(frequent_words(documents)))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured.join(
            frequent,
            (F.xxhash64("kept.source") == F.col("host")) & (F.col("content") == F.col("text_hash")),
            "left",
        )
        .withColumn("words_left", F.col("n_words") - F.coalesce("frequent_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("passed", ~failed & (F.col("words_left") >= MIN_SHARE_LEFT * F.col("n_words")))
        .drop("content", "lines", "line_words", "host", "text_hash", "frequent_words")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of the folder.

    One row for each document: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``words_left``.
    """
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "kept.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.col("passed").alias("kept"),
        "words_left",
    )


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass, with all their columns."""
    return judge(docs, tuple(docs.columns)).filter("passed").select("kept.*")
