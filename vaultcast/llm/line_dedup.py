"""Remove boilerplate lines that stand on many sites.

A HyperLogLog sketch for each line estimates the number of sites that have it. Sketches merge
before and after the shuffle, so a line found everywhere costs no more than a rare one.
Only lines close to the limit are counted exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultcast.llm.lines import Lines, is_copy
from vaultcast.llm.tables import SMALL_ROWS, broadcast_if_small, written
from vaultcast.llm.text_arrays import Texts, lists, map_texts

#: A line is boilerplate if at least this many sites have it.
MIN_SITES = 10

#: Estimates within this share of the limit are replaced by exact counts: five standard errors of the sketch.
NEAR_LIMIT = 0.1


def hash_lines(column: pa.Array) -> list[pa.Array]:
    """Hash, number and words of every line that has a word."""
    lines = Lines(Texts(column))
    counts = np.bincount(lines.rows, minlength=len(column))
    return [
        lists(lines.hashes.view(np.int64), counts),
        lists(lines.numbers.astype(np.int64), counts),
        lists(lines.n_words.astype(np.int64), counts),
    ]


_FIELDS = "hashes array<long>, numbers array<long>, words array<long>"


def widespread_lines(documents: DataFrame, site: str) -> DataFrame:
    """Hashes (``boilerplate``) of the lines that at least MIN_SITES sites have. A missing site is none."""
    lines = map_texts(documents, hash_lines, _FIELDS, (site,)).select(
        F.col(f"kept.`{site}`").alias("site"), F.explode("hashes").alias("line")
    )
    spread = written(
        lines.filter("site is not null")
        .groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"))).alias("sites"))
        .filter(F.col("sites") >= MIN_SITES * (1 - NEAR_LIMIT))
    )
    near = spread.filter(F.col("sites") <= MIN_SITES * (1 + NEAR_LIMIT)).select("line")
    counted = (
        lines.join(broadcast_if_small(near), "line")
        .groupBy("line")
        .agg(F.countDistinct("site").alias("sites"))
        .filter(F.col("sites") >= MIN_SITES)
    )
    sure = spread.filter(F.col("sites") > MIN_SITES * (1 + NEAR_LIMIT))
    return sure.select(F.col("line").alias("boilerplate")).unionAll(counted.select("line"))


def strip_lines(documents: DataFrame, site: str = "source") -> DataFrame:
    """``documents`` without boilerplate lines.

    All columns stay, with the new ``text``; ``removed_lines`` (an array of line numbers, from
    0) is added, in place of a column of that name. A null text stays null.
    Documents are told apart by id and text, so rows that repeat both are treated alike.
    A text copied to many sites is no boilerplate: copies and near copies (see ``is_copy``) count as one site
    if they have the same longest widespread line.
    """
    identity = {"_id": F.coalesce("doc_id", F.lit(-1)), "_content": F.xxhash64("text")}
    lines = map_texts(documents.withColumns(identity), hash_lines, _FIELDS, (*identity, site)).select(
        *(f"kept.{name}" for name in identity),
        F.xxhash64(f"kept.`{site}`").alias("_site"),
        F.col(f"kept.`{site}`").isNotNull().alias("_has_site"),
        F.aggregate("words", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_words"),
        F.explode(F.arrays_zip("hashes", "numbers", "words")).alias("line"),
    )
    boilerplate = broadcast_if_small(written(widespread_lines(documents, site)))
    shared = written(
        lines.join(boilerplate, F.col("line.hashes") == F.col("boilerplate"))
        .groupBy(*identity, "_site", "_has_site", "n_words")
        .agg(F.collect_set(F.struct("line.words", "line.hashes", "line.numbers")).alias("shared"))
    )
    shared_words = F.aggregate("shared", F.lit(0).cast("long"), lambda total, line: total + line["words"])
    origin = F.when(is_copy(F.col("n_words"), shared_words), F.array_max("shared")["hashes"]).otherwise(F.col("_site"))
    placed = shared.select(*identity, "_has_site", origin.alias("origin"), F.explode("shared").alias("line")).select(
        *identity, "_has_site", "origin", "line.hashes", "line.numbers"
    )
    sure = written(
        placed.filter("_has_site")
        .groupBy("hashes")
        .agg(F.countDistinct("origin").alias("sites"))
        .filter(F.col("sites") >= MIN_SITES)
        .select("hashes")
    )
    if sure.count() <= SMALL_ROWS:
        return _strip_known(documents, sorted(row.hashes for row in sure.collect()))
    found = written(placed.join(sure, "hashes").groupBy(*identity).agg(F.collect_set("numbers").alias("_removed")))
    left = F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains("_removed", number.cast("long")))
    columns = [name for name in documents.columns if name != "removed_lines"]
    # The input's columns stay in a struct, apart from those of the join.
    return (
        documents.select(F.struct(*(f"`{name}`" for name in columns)).alias("kept"), "text", *(value.alias(name) for name, value in identity.items()))
        .join(found, list(identity), "left")
        .select(
            *(
                F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text")
                if name == "text"
                else F.col("kept")[name].alias(name)
                for name in columns
            ),
            F.array_sort(F.coalesce("_removed", F.array().cast("array<long>"))).alias("removed_lines"),
        )
    )


def _strip_known(documents: DataFrame, boilerplate: list[int]) -> DataFrame:
    """``documents`` without the lines of these hashes. The list goes to the texts, so no text is shuffled."""
    columns = [name for name in documents.columns if name != "removed_lines"]
    shared = documents.sparkSession.sparkContext.broadcast(np.array(boilerplate, np.int64))

    def apply(column: pa.Array) -> list[pa.Array]:
        lines = Lines(Texts(column))
        gone = np.isin(lines.hashes.view(np.int64), shared.value)
        rows, numbers = lines.rows[gone], lines.numbers[gone].astype(np.int64)
        removed = lists(numbers, np.bincount(rows, minlength=len(column)))
        texts = column.to_pylist()
        for row in np.unique(rows).tolist():
            without = set(removed[row].as_py())
            texts[row] = "\n".join([line for n, line in enumerate(texts[row].split("\n")) if n not in without])
        return [pa.array(texts, pa.string()), removed]

    stripped = map_texts(documents, apply, "text string, removed_lines array<long>", tuple(columns))
    return stripped.select(
        *(F.col("text") if name == "text" else F.col("kept")[name].alias(name) for name in columns), "removed_lines"
    )


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder without boilerplate: ``doc_id``, ``text`` and ``removed_lines``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return strip_lines(documents).select("doc_id", "text", "removed_lines")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their columns, without boilerplate lines; ``n_chars`` follows the new text."""
    return strip_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*(f"`{name}`" for name in docs.columns))
