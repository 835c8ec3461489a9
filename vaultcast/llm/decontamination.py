"""Find benchmark passages in documents with a Wu-Manber search over words.

A benchmark item is cut into windows of 13 consecutive words. The search looks at a
document only where a window could end: a table of word blocks says how far it may jump
ahead, a block that ends some window selects the few windows to test, and a direct
comparison confirms them. Most of a clean document is skipped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultcast.llm.text_arrays import map_texts

#: Words in a window, and in the blocks of the shift table.
WINDOW, BLOCK = 13, 3

#: Benchmark text searched for in one pass over the documents.
PASS_BYTES = 4 << 20

#: A document is contaminated if at least one word in this many lies in benchmark passages.
HIT_SHARE = 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, ASCII letters in lower case and non-ASCII characters."""
    return _WORD.findall(text.lower())


class WindowSearch:
    """Search for all windows of one length.

    ``items`` maps item ids to their words. All windows must have ``length`` words.
    """

    def __init__(self, items: dict[str, list[bytes]], length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.items = items
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[str, int]]] = defaultdict(list)
        for item, words in items.items():
            last_end = len(words) - length
            for end in range(self.block, len(words) + 1):
                block = tuple(words[end - self.block : end])
                # Distance to the end of the first window that holds this block.
                distance = max(0, length - end)
                self.shifts[block] = min(self.shifts.get(block, self.jump), distance)
                if 0 <= end - length <= last_end:
                    self.buckets[block].append((item, end - length))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of every occurrence of a window, with the items that have the window."""
        length, block, jump, shifts = self.length, self.block, self.jump, self.shifts
        end = length
        while end <= len(words):
            key = tuple(words[end - block : end])
            shift = shifts.get(key, jump)
            if shift:
                end += shift
                continue
            window = words[end - length : end]
            found = {
                item for item, start in self.buckets[key] if self.items[item][start : start + length] == window
            }
            if found:
                yield end - length, found
            end += 1


def build_searches(benchmark: list[tuple[str, str]]) -> list[WindowSearch]:
    """One search for the full windows and one for each length of shorter items."""
    by_length: dict[int, dict[str, list[bytes]]] = defaultdict(dict)
    for number, (item, text) in enumerate(benchmark):
        if words := words_of((text or "").encode()):
            by_length[min(WINDOW, len(words))][f"{number}:{item or ''}"] = words
    return [WindowSearch(items, length) for length, items in sorted(by_length.items())]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark as lists of rows that hold up to PASS_BYTES of text each."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(text or "") > PASS_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    yield block


def find_hits(documents: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add to every document its words, the positions of words in benchmark passages, and the items found.

    Result: ``kept`` (struct of the columns in ``keep``), ``n_words``, ``hits`` (sorted
    word positions) and ``items`` (sorted ids). A null or empty text has no words. Rows
    of the benchmark without words match nothing; a missing item id counts as ''.
    A benchmark of more than PASS_BYTES takes one pass over the documents for each such
    block; their results meet by the kept columns and the text, and every row stays.
    """
    context = documents.sparkSession.sparkContext

    def one_pass(block: list[tuple[str, str]]) -> DataFrame:
        shared = context.broadcast(block)
        built: list[list[WindowSearch]] = []

        def apply(texts: pa.Array) -> list[pa.Array]:
            if not built:
                built.append(build_searches(shared.value))
            counts, hits, items, contents = [], [], [], []
            for text in texts.cast(pa.large_binary()).to_pylist():
                words = words_of(text or b"")
                hit, found = set(), set()
                for search in built[0]:
                    for start, names in search.find(words):
                        hit.update(range(start, start + search.length))
                        found |= names
                counts.append(len(words))
                contents.append(xxhash.xxh3_128_digest(text or b""))
                hits.append(sorted(hit))
                items.append(sorted({name.split(":", 1)[1] for name in found}))
            return [
                pa.array(counts, pa.int64()),
                pa.array(hits, pa.list_(pa.int64())),
                pa.array(items, pa.list_(pa.string())),
                pa.array(contents, pa.binary()),
            ]

        return map_texts(documents, apply, "n_words long, hits array<long>, items array<string>, content binary", keep)

    blocks = benchmark_blocks(benchmark)
    first, others = one_pass(next(blocks)), [one_pass(block) for block in blocks]
    if not others:
        return first.drop("content")
    # Rows that repeat all kept columns and the text have the same hits: they meet as one row and part again.
    passes = [
        first.withColumn("copies", F.lit(1)),
        *(found.filter(F.size("hits") > 0).withColumn("copies", F.lit(0)) for found in others),
    ]
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
    return (
        reduce(DataFrame.unionAll, passes)
        .groupBy("kept", "n_words", "content")
        .agg(union("hits"), union("items"), F.sum("copies").alias("copies"))
        .select("kept", "n_words", "hits", "items", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .drop("col")
    )


def is_contaminated() -> F.Column:
    """Whether enough of a row of ``find_hits`` lies in benchmark passages."""
    n_hit = F.size("hits")
    return (n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of the folder.

    One row for each document: ``doc_id``, ``n_words``, ``n_hit`` (words inside benchmark
    passages), ``n_items``, ``items_sha256`` (of the sorted, comma-joined item ids) and
    ``contaminated``. Documents without text have no words and are clean.
    """
    found = find_hits(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        "kept.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not contaminated by the folder's benchmark, with all their columns."""
    found = find_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), tuple(docs.columns))
    return found.filter(~is_contaminated()).select("kept.*")
