"""Find licence texts and notices in documents.

Lines, paragraphs and runs of paragraphs are compared with licence templates by the Dice coefficient
of their distinct word pairs. Two texts of very different size can't be alike, so each
passage meets only the templates whose size allows the least similarity asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultcast.llm.licence_templates import LICENCES

#: Least Dice coefficient of a match.
MIN_SIMILARITY = 0.85

#: Most paragraphs of a licence text in its usual layout: BSD-3-Clause has three numbered ones between two others.
MAX_PARAGRAPHS = 5


def words(text: str | Column) -> Column:
    """Words of a text in lower case, without punctuation."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda word: word != "")


def word_pairs(words: str | Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.xxhash64(a, b)))


def template_table(spark: SparkSession, licences: dict[str, list[str]]) -> DataFrame:
    """Templates with their word pairs, once for each number of pairs (``size``) that a match may have."""
    rows = [(licence, text) for licence, texts in licences.items() for text in texts]
    templates = (
        spark.createDataFrame(rows, "licence string, text string")
        .withColumn("words", words("text"))
        .select("licence", word_pairs("words").alias("template"))
    )
    ratio = (2 - MIN_SIMILARITY) / MIN_SIMILARITY
    own = F.size("template")
    sizes = F.sequence(F.ceil(own / ratio).cast("int"), F.floor(own * ratio).cast("int"))
    return templates.select("licence", "template", F.explode(sizes).alias("size"))


def licence_pairs(templates: DataFrame) -> Column:
    """All word pairs of the templates as a literal. They are as many as the licences have words."""
    pairs = templates.select(F.explode("template").alias("pair")).distinct().collect()
    return F.array(*(F.lit(row.pair) for row in pairs)).cast("array<long>")


def paragraph_runs(parts: str) -> Column:
    """Runs of two and more neighbouring paragraphs that begin and end with licence text.

    A paragraph whose pairs are strange to all licences but for less than half of MIN_SIMILARITY only
    lowers the similarity of a run that begins or ends with it, so the run without it is the one to compare.
    """
    count = F.size(parts)
    ends = lambda first, length: F.get(parts, first)["licensed"] & F.get(parts, first + length - 1)["licensed"]

    def runs(length: int) -> Column:
        starts = F.when(count >= length, F.sequence(F.lit(0), count - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            F.filter(starts, lambda first: ends(first, length)), lambda first: F.slice(parts, first + 1, length)
        )

    return F.when(
        F.exists(parts, lambda part: part["licensed"]), F.concat(*(runs(n) for n in range(2, MAX_PARAGRAPHS + 1)))
    )


def find_licences(documents: DataFrame, licences: dict[str, list[str]] = LICENCES) -> DataFrame:
    """Licence passages of all documents: ``doc_id``, ``passage``, ``licence`` and ``similarity``.

    Passages are the lines of a text, its paragraphs, and runs of up to MAX_PARAGRAPHS paragraphs. Each appears once for
    a document, with the most similar licence; of equally similar ones, the first by name.
    Documents without text, or with none that is like a template, give no row. Rows that repeat an id count as one
    document. An empty table gives no rows.
    """
    templates = template_table(documents.sparkSession, licences)
    known = licence_pairs(templates)
    # Each step works on the array of the last one, so that no expression is evaluated twice.
    split = lambda passages: F.transform(passages, lambda text: F.struct(text.alias("passage"), words(text).alias("words")))
    paired = lambda parts: F.transform(
        parts, lambda part: F.struct(part["passage"].alias("passage"), part["words"].alias("words"), word_pairs(part["words"]).alias("pairs"))
    )
    licensed = lambda part: 2 * F.size(F.array_intersect(part["pairs"], known)) >= MIN_SIMILARITY * F.size(part["pairs"])
    paragraphs = (
        documents.select("doc_id", F.split("text", r"\n\s*\n").alias("texts"))
        .select(
            "doc_id",
            paired(split("texts")).alias("parts"),
            paired(
                split(F.flatten(F.transform(F.filter("texts", lambda text: F.contains(text, F.lit("\n"))), lambda text: F.split(text, "\n"))))
            ).alias("lines"),
        )
        .select(
            "doc_id",
            "lines",
            F.transform("parts", lambda part: part.withField("licensed", (F.size(part["pairs"]) > 0) & licensed(part))).alias("parts"),
        )
    )
    joined = F.transform(
        paragraph_runs("parts"),
        lambda run: F.struct(
            F.array_join(F.transform(run, lambda part: part["passage"]), "\n\n").alias("passage"),
            F.flatten(F.transform(run, lambda part: part["words"])).alias("words"),
        ),
    )
    short = lambda parts: F.transform(parts, lambda part: F.struct(part["passage"].alias("passage"), part["pairs"].alias("pairs")))
    none = F.array().cast("array<struct<passage:string,pairs:array<bigint>>>")
    passages = paragraphs.select(
        "doc_id", F.explode(F.concat(short("lines"), short("parts"), F.coalesce(short(paired(joined)), none))).alias("part")
    ).select("doc_id", "part.passage", "part.pairs", F.size("part.pairs").alias("size"))
    similarity = 2 * F.size(F.array_intersect("pairs", "template")) / (F.col("size") + F.size("template"))
    return (
        passages.join(F.broadcast(templates), "size")
        .select("doc_id", "passage", "licence", similarity.alias("similarity"))
        .filter(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("doc_id", "passage")
        .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "licence")).alias("best"))
        .select("doc_id", "passage", "best.licence", (-F.col("best.distance")).alias("similarity"))
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence passages of the folder's documents: ``doc_id``, ``passage``, ``licence``, ``similarity``."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
