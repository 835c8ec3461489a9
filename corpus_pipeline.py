"""Prepare a text corpus for training: filter, clean, deduplicate, decontaminate and tokenise.

Each stage is a function of the session, the documents that the last one kept, and the data
folder. Its result is written as Parquet, and the next stage reads that.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from vaultcast.llm.decontamination import drop_contaminated
from vaultcast.llm.line_dedup import drop_boilerplate
from vaultcast.llm.quality_rules import keep_good
from vaultcast.llm.sentence_pieces import tokenize
from vaultcast.llm.shingle_join import keep_one_of_each_group
from vaultcast.llm.tables import shared_folder

STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last result.

    The results of the stages stay in a new folder below the session's checkpoint folder.
    """
    folder = os.path.join(shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(os.path.join(folder, name))
        docs = spark.read.schema(result.schema).parquet(os.path.join(folder, name))
    return docs
