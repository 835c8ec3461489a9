"""Labelled documents to learn a classifier from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that a classifier learns from. Of more, those with the lowest hash of their id are taken.
MAX_LABELLED = 100_000


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: one in four, by the checksum of its id as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % 4 == 2, F.lit(False))


def labelled(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of labelled documents that aren't held out.

    At most MAX_LABELLED rows of ``labels`` take part, so that they can be broadcast.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(MAX_LABELLED)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
