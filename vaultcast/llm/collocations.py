"""Find collocations: phrases whose words stand together more often than their parts suggest.

Phrases are counted by length. A phrase can only be frequent if its parts are, so each pass over the
texts skips all phrases with a part that the last pass found to be rare, and the table of counts
stays small. The counts are then read as sorted streams: in the order of phrase beginnings and
in the order of phrase endings, each merged in lockstep with the phrases cut in two. That gives the
counts of both parts, and likewise the most frequent longer phrase around each phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultcast.llm.tables import written
from vaultcast.llm.text_arrays import LOWER, Texts, byte_sequence, byte_table, limit_batches, mix, shingle_hashes, slices

#: Most words of a phrase, and the fewest occurrences of a frequent one.
MAX_WORDS, MIN_COUNT = 4, 30

#: A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
MAX_EXTENDED_PERCENT = 80

#: Phrases reported for each language.
TOP = 2000

#: Bits that remember frequent phrases of one length by hash. Others that share a bit cost time, not correctness.
FILTER_BITS = 1 << 26

#: Language of texts without one.
NO_LANGUAGE = "und"

_BREAK = byte_table(lambda b: b in b".,;:!?" or 10 <= b <= 13)
_WORD = ~_BREAK & byte_table(lambda b: b not in (9, 32))


class Phrases:
    """Words of a run of texts, and the phrases in them that may be frequent.

    ``filters`` holds the frequent phrases of 1, 2, ... words as bits.
    """

    def __init__(self, column: pa.Array, languages: pa.Array, filters: list[np.ndarray]):
        texts = Texts(column)
        self.bytes = LOWER[texts.bytes]
        self.starts, self.ends = texts.spans(_WORD[texts.bytes])
        self.rows = texts.rows(self.starts)
        # Both a mark and the end of a text end a piece; phrases lie within one.
        self.piece = np.concatenate(([0], np.cumsum(_BREAK[texts.bytes])))[self.starts] + self.rows
        names = Texts(languages.cast(pa.string()))
        language = byte_sequence(names.bytes).hashes(names.offsets[:-1], names.offsets[1:])
        self.words = mix(byte_sequence(self.bytes).hashes(self.starts, self.ends) + language[self.rows])
        self.filters = filters

    def _known(self, length: int) -> np.ndarray:
        """Whether the phrase of ``length`` words that begins at each word may be frequent."""
        bits = self.filters[length - 1]
        place = shingle_hashes(self.words, length) % np.uint64(8 * len(bits))
        return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def find(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each phrase of ``length`` words that may be frequent."""
        hashes = shingle_hashes(self.words, length)
        possible = self.piece[: len(hashes)] == self.piece[length - 1 :][: len(hashes)]
        if length <= len(self.filters):
            possible &= self._known(length)
        elif length > 1 and len(hashes):
            parts = self._known(length - 1)
            possible &= parts[:-1] & parts[1:]
        first = np.flatnonzero(possible)
        return first, hashes[first]

    def text(self, first: int, length: int) -> bytes:
        ends = zip(self.starts[first : first + length].tolist(), self.ends[first : first + length].tolist())
        return b" ".join([self.bytes[start:end].tobytes() for start, end in ends])


def _map_phrases(documents: DataFrame, filters: Broadcast, count, schema: str) -> DataFrame:
    """Apply ``count`` to the phrases of all texts, a few megabytes at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, texts = batch.columns
            for start, length in slices(texts):
                language = languages.slice(start, length)
                yield count(Phrases(texts.slice(start, length), language, filters.value), language)

    limit_batches(documents.sparkSession)
    return documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)), "text").mapInArrow(run, schema)


def _hash_counts(documents: DataFrame, filters: Broadcast, length: int) -> DataFrame:
    """Occurrences ``n`` of the phrases of ``length`` words by the last 32 bits of their hashes, as ``phrase``.

    Nearly all phrases are rare and each is shuffled once, so half a hash saves much of the disk. Phrases that
    share it are counted together, which can only let a rare one pass.
    """

    def count(phrases: Phrases, _: pa.Array) -> pa.RecordBatch:
        hashes, counts = np.unique(phrases.find(length)[1].astype(np.uint32), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int32)), pa.array(counts)], ["phrase", "n"])

    return _map_phrases(documents, filters, count, "phrase int, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def _frequent_bits(documents: DataFrame, filters: Broadcast, length: int) -> np.ndarray:
    """Frequent phrases of ``length`` words as FILTER_BITS bits."""
    counts = _hash_counts(documents, filters, length)
    # FILTER_BITS is a power of two, so the sign of a hash doesn't change its remainder.
    place = F.pmod("phrase", F.lit(FILTER_BITS)) + 1
    rows = (
        counts.filter(F.col("n") >= MIN_COUNT)
        .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in rows:
        at = (bucket - 1) * len(part)
        bits[at : at + len(part)] = np.frombuffer(part, np.uint8)[: len(bits) - at]
    return bits


def count_phrases(documents: DataFrame) -> DataFrame:
    """Frequent phrases of 1 to MAX_WORDS words: ``lang``, ``phrase`` (words joined by blanks) and ``n``.

    The phrase '' has the number of all words. Phrases don't cross marks or line breaks, and A-Z are
    lower-cased. A null text counts as empty, and texts without a language form one of their own.
    """
    context = documents.sparkSession.sparkContext
    filters: list[np.ndarray] = []
    for length in range(1, MAX_WORDS):
        filters.append(_frequent_bits(documents, context.broadcast(list(filters)), length))

    def count(phrases: Phrases, languages: pa.Array) -> pa.RecordBatch:
        rows, texts, counts = [np.arange(len(languages))], [b""] * len(languages), [np.bincount(phrases.rows, minlength=len(languages))]
        for length in range(1, MAX_WORDS + 1):
            first, hashes = phrases.find(length)
            _, at, n = np.unique(hashes, return_index=True, return_counts=True)
            rows.append(phrases.rows[first[at]])
            counts.append(n)
            texts += [phrases.text(word, length) for word in first[at].tolist()]
        columns = [languages.take(pa.array(np.concatenate(rows))), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(counts))], ["lang", "phrase", "n"])

    counts = _map_phrases(documents, context.broadcast(filters), count, "lang string, phrase string, n long")
    total = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return total.filter((F.col("n") >= MIN_COUNT) | ((F.col("phrase") == "") & (F.col("n") > 0)))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score the phrases of two words or more in a written table of ``count_phrases``.

    Result: ``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the parts at its weakest cut
    (the first of equal ones), and ``score``. Phrases that mostly stand in a longer one are dropped.
    """
    words = F.split("phrase", " ")
    join = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    phrases = counts.filter(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", join(F.lit(1), F.col("cut")).alias("left"), join(F.col("cut") + 1, size).alias("right")
    )
    stream = lambda part, count: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)).hint("merge")
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)").cast("long")
    weakest = (
        cuts.join(stream("left", "l"), ["lang", "left"])
        .join(stream("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    )
    spans = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), "
        "start -> array_join(slice(words, start, n), ' '))))"
    )
    longer = (
        phrases.filter(size > 2)
        .select("lang", F.col("a").alias("longer"), F.explode(spans).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    stands_alone = F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {MAX_EXTENDED_PERCENT} * cast(a as decimal(20, 0))")
    return (
        weakest.join(longer.hint("merge"), ["lang", "phrase"], "left")
        .filter(stands_alone)
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def find_collocations(documents: DataFrame) -> DataFrame:
    """The TOP collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``n`` is the number of all words of the language. Equal scores rank by count, then by phrase. Rows
    that repeat a document count again. Without frequent phrases the result is empty.
    """
    counts = written(count_phrases(documents))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    return (
        score_phrases(counts)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
        .filter(F.col("rank") <= TOP)
        .join(counts.filter("phrase = ''").select("lang", "n"), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations in the folder's documents; see ``find_collocations``."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
