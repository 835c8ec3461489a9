"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a table of a few numbers that every executor can hold.
SMALL_ROWS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one is set only where the session has none."""
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = f"file://{tempfile.mkdtemp(prefix='corpus-')}"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def written(frame: DataFrame, **options: str) -> DataFrame:
    """``frame`` written to the shared folder and read again.

    Spark then knows the table's size, so that it broadcasts small tables by itself,
    and a lost executor costs no more than reading again.
    """
    spark = frame.sparkSession
    path = os.path.join(shared_folder(spark), f"table-{uuid.uuid4().hex}")
    frame.write.parquet(path, **options)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a written table of a few numeric columns for broadcast if it has up to SMALL_ROWS rows.

    A larger table is joined by a shuffle.
    """
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table
