"""Remove long passages that stand more than once in a corpus, found with suffix arrays.

A suffix array of a whole corpus fits no machine, so it is built in pieces. The windows of
LENGTH bytes are dealt into groups in which equal windows always meet. Most groups hold one piece
of text, or copies of one piece, and are settled by hashes. The others get a suffix array each, whose
common-prefix intervals are scanned with a stack for repeats that can't be extended to the left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultcast.llm.tables import written
from vaultcast.llm.text_arrays import Texts, byte_sequence, lists, map_texts, slices

#: Bytes of the shortest repeat, and of the grams that deal windows of that length into groups.
LENGTH, GRAM = 200, 140

#: Different segments that share one suffix array. Windows of larger groups are counted one by one.
LARGEST_GROUP = 300

_KEY = ["_id", "_content"]

#: Stands for a missing document id in joins.
_NO_ID = -(1 << 63)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cut_segments(column: pa.Array) -> list[pa.Array]:
    """Cut the windows of LENGTH bytes of each text into runs with the same least gram.

    Equal windows have equal grams, so they meet by ``gram`` wherever they stand. A run is
    given by its gram, the hash of all its bytes, its first window, the number of windows, and
    whether the gram stands in it twice, so that its own windows may be equal.
    """
    texts = Texts(column)
    sizes = np.diff(texts.offsets)
    total = len(texts.bytes)
    if total < LENGTH:
        none = lists(np.zeros(0, np.int64), np.zeros(len(texts), np.int64))
        return [none] * 5
    hashed = byte_sequence(texts.bytes)
    at = np.arange(total - GRAM + 1)
    width = LENGTH - GRAM + 1
    grams = hashed.hashes(at, at + GRAM)
    least = _sliding_least(grams, width)
    # Places of the grams that are least in a window, and how many so far repeat the one before.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(grams == ~_sliding_least(~np.concatenate((edge, least, edge)), width))
    again = np.concatenate(([0, 0], np.cumsum(grams[chosen[1:]] == grams[chosen[:-1]])))
    inside = np.zeros(total + 1, np.int64)
    long = sizes >= LENGTH
    np.add.at(inside, texts.offsets[:-1][long], 1)
    np.add.at(inside, texts.offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside)[: len(least)] > 0
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    change[texts.offsets[:-1][texts.offsets[:-1] < len(least)]] = True
    heads = np.flatnonzero(change & inside)
    # A run ends where the next begins or its text has no more windows.
    rows = texts.rows(heads)
    last = texts.offsets[rows + 1] - LENGTH + 1
    ends = np.minimum(np.append(heads[1:], total), last)
    # Texts that repeat a gram over and over have long runs, which are cut again.
    pieces = -(-(ends - heads) // width)
    which = np.repeat(np.arange(len(heads)), pieces)
    step = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    heads, ends, rows = heads[which] + step * width, ends[which], rows[which]
    ends = np.minimum(ends, heads + width) if len(heads) else ends
    counts = texts.per_text(rows)
    first, last = np.searchsorted(chosen, heads), np.searchsorted(chosen, ends + width - 1)
    twice = again[last] > again[np.minimum(first + 1, last)]
    return [
        lists(least[heads].view(np.int64), counts),
        lists(hashed.hashes(heads, ends + LENGTH - 1).view(np.int64), counts),
        lists(heads - texts.offsets[rows], counts),
        lists(ends - heads, counts),
        lists(twice, counts),
    ]


def _common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def maximal_repeats(segments: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Strings of at least LENGTH bytes that stand more than once in ``segments``.

    Yields the length of each repeat and all its occurrences, as segment number and offset.
    Repeats that every occurrence could extend to the left within its segment are left out,
    as the extended repeat holds them.
    """
    suffixes = sorted(
        (text[start:], number, start)
        for number, text in enumerate(segments)
        for start in range(len(text) - LENGTH + 1)
    )
    before = [segments[number][start - 1] if start else -1 for _, number, start in suffixes]
    # Number of places up to each suffix where the byte before changes; -1 counts as a change.
    changes = [0] * len(suffixes)
    for i in range(1, len(suffixes)):
        changes[i] = changes[i - 1] + (before[i] != before[i - 1] or before[i] < 0)
    stack: list[tuple[int, int]] = []
    for i in range(1, len(suffixes) + 1):
        common = _common_prefix(suffixes[i - 1][0], suffixes[i][0]) if i < len(suffixes) else 0
        first = i - 1
        while stack and stack[-1][0] > common:
            length, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield length, [(number, start) for _, number, start in suffixes[first:i]]
        if common >= LENGTH and (not stack or stack[-1][0] < common):
            stack.append((common, first))


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(joined[-1][1], end)
        else:
            joined.append((start, end))
    return joined


def _scan_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats within each group of segments, which come sorted by ``gram``."""
    names = ["_id", "_content", "start", "end"]

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found: list[tuple] = []
    for _, group in groupby(rows(), key=lambda row: row[0]):
        members = list(group)
        # Repeats inside one another are joined here, before they are shuffled.
        ends: list[dict[int, int]] = [{} for _ in members]
        for length, places in maximal_repeats([text for *_, text in members]):
            for number, offset in places:
                ends[number][offset] = max(ends[number].get(offset, 0), offset + length)
        for (_, own_id, content, first, _), covered in zip(members, ends):
            for start, end in _joined(covered.items()):
                found.append((own_id, content, first + start, first + end))
        if len(found) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)


def find_repeats(texts: DataFrame) -> DataFrame:
    """Spans of repeated strings of LENGTH bytes or more: ``_id``, ``_content``, ``start``, ``end``.

    ``texts`` has the columns of the key and ``text``. Spans of a text may overlap.
    """
    fields = "gram array<long>, hash array<long>, start array<long>, windows array<long>, twice array<boolean>"
    group = Window.partitionBy("gram")
    in_order = group.orderBy("hash")
    segments = (
        map_texts(texts, cut_segments, fields, _KEY)
        .select("kept.*", F.explode(F.arrays_zip("gram", "hash", "start", "windows", "twice")).alias("segment"))
        .select(*_KEY, "segment.*")
        .withColumn("is_first", F.coalesce(F.lag("hash").over(in_order) != F.col("hash"), F.lit(True)))
        .withColumn("is_last", F.coalesce(F.lead("hash").over(in_order) != F.col("hash"), F.lit(True)))
        .withColumn("different", F.max(F.dense_rank().over(in_order)).over(group))
        .filter("different > 1 or twice or not is_first or not is_last")
        .select(
            *_KEY,
            F.struct(
                "gram",
                "start",
                (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"),
                (~F.col("is_first") | ~F.col("is_last")).alias("is_copy"),
                (F.col("is_first") & ((F.col("different") > 1) | F.col("twice"))).alias("is_open"),
                (F.col("different") > LARGEST_GROUP).alias("is_large"),
            ).alias("segment"),
        )
        .filter("segment.is_copy or segment.is_open")
    )
    # Several steps start from the segments, so they are found once and written.
    by_text = written(segments.groupBy(*_KEY).agg(F.collect_list("segment").alias("segments")))
    copies = by_text.select(*_KEY, F.explode(F.filter("segments", lambda own: own["is_copy"])).alias("own")).select(
        *_KEY, "own.start", "own.end"
    )
    content = F.col("text").cast("binary")
    cut = lambda own: F.struct(
        own["gram"], own["start"], own["is_large"], F.substring(content, own["start"] + 1, own["end"] - own["start"])
    )
    opened = (
        texts.join(by_text, _KEY)
        .select(*_KEY, F.explode(F.transform(F.filter("segments", lambda own: own["is_open"]), cut)).alias("own"))
        .select(*_KEY, "own.*")
        .toDF(*_KEY, "gram", "start", "is_large", "bytes")
    )
    scanned = (
        opened.filter("not is_large")
        .select("gram", *_KEY, "start", "bytes")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(_scan_groups, "_id long, _content long, start long, end long")
    )
    places = F.sequence(F.lit(0), F.length("bytes") - LENGTH)
    windows = opened.filter("is_large").select(
        *_KEY,
        F.explode(
            F.transform(
                places,
                lambda at: F.struct(
                    (F.col("start") + at).alias("start"),
                    F.xxhash64("gram", F.substring("bytes", at + 1, F.lit(LENGTH))).alias("window"),
                ),
            )
        ).alias("own"),
    )
    repeated = windows.groupBy("own.window").count().filter("count > 1").select("window")
    counted = (
        windows.select(*_KEY, "own.*")
        .join(repeated, "window")
        .select(*_KEY, "start", (F.col("start") + LENGTH).alias("end"))
    )
    return copies.unionAll(scanned).unionAll(counted)


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of each text and cut them out."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        for first, length in slices(batch.column("text")):
            part = batch.slice(first, length)
            sizes, removed, left = [], [], []
            for text, spans in zip(
                part.column("text").cast(pa.large_binary()).to_pylist(), part.column("spans").to_pylist()
            ):
                text, joined = text or b"", _joined((own["start"], own["end"]) for own in spans or [])
                bounds = [0, *(bound for own in joined for bound in own), len(text)]
                sizes.append(len(text))
                removed.append([{"start": start, "end": end} for start, end in joined])
                left.append(b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])))
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns], ["doc_id", "n_bytes", "removed", "left"]
            )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of LENGTH bytes found elsewhere, too.

    The other place may be in the same text, and may overlap. Result: ``doc_id``, ``n_bytes``, ``removed``
    (maximal spans ``start`` to ``end``, in bytes) and ``left``, the other bytes. A null text counts as empty.
    Documents are told apart by id and text; rows that repeat both are copies of each other.
    """
    # Both joins with the texts use the same columns, so that Spark shuffles the texts once.
    texts = documents.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("_id"), F.xxhash64("text").alias("_content"), "text"
    )
    spans = find_repeats(texts).groupBy(*_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    fields = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, left binary"
    return texts.join(spans, _KEY, "left").select(
        F.nullif("_id", F.lit(_NO_ID)).alias("doc_id"), "text", "spans"
    ).mapInArrow(_remove, fields)


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats take from every document of the folder.

    One row for each document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` (of the
    bytes left).
    """
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"]
    )
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("left", 256).alias("kept_sha256"),
    )
