"""Vectorised text helpers for functions that run on Arrow batches inside Spark tasks.

Texts are handled as one byte buffer with offsets, as Arrow stores them, so that
words, hashes and counts of a few hundred documents come from a handful of numpy
calls. Batches are cut into slices of a few hundred kilobytes, which bounds the memory of a
task whatever the batch size. One document is never split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 18

#: Most bytes that Spark hands to a Python worker at once. It holds each batch several times on the way.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(pattern: Callable[[int], bool]) -> np.ndarray:
    """Lookup table of the byte values that ``pattern`` accepts."""
    return np.array([pattern(value) for value in range(256)])


#: Bytes of words that end at white space: everything but blanks, tabs and line breaks.
NOT_SPACE = byte_table(lambda b: b != 32 and not 9 <= b <= 13)

#: Upper-case ASCII letters become lower case, other bytes stay.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Texts:
    """Texts of a batch slice as one byte array; a null text counts as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, is_inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes marked by ``is_inside``; no run crosses a text's end."""
        size = len(self.bytes)
        if not size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.zeros(size + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], is_inside[:-1]))
        after = np.concatenate((is_inside[1:], [False]))
        starts = np.flatnonzero(is_inside & (~before | edge[:-1]))
        ends = np.flatnonzero(is_inside & (~after | edge[1:])) + 1
        return starts, ends

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def per_text(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count, or sum of weights, for each text."""
        return np.bincount(rows, weights, len(self)).astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Sequence64:
    """Hashes of slices of a sequence of 64-bit values.

    Equal slices get equal hashes wherever they stand. Each costs two lookups in a
    running polynomial, whatever its length.
    """

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_RADIX, len(values)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _powers(_RADIX_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])


_kept_powers: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, kept for the next call."""
    known = _kept_powers.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, 2 * SLICE_BYTES), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if len(known) <= 4 * SLICE_BYTES:
            _kept_powers[int(base)] = known
    return known[:count]


def byte_sequence(data: np.ndarray) -> Sequence64:
    """Hashes of slices of a byte array."""
    return Sequence64(_BYTE_VALUES[data])


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` word hashes, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for shift in range(length):
        total = total * _RADIX + words[shift : shift + count]
    return mix(total)


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts that hold about ``slice_bytes`` together."""
    ends = np.cumsum(np.diff(Texts(texts).offsets))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
        yield start, stop - start
        start = stop


def limit_batches(spark: SparkSession) -> None:
    """Give Arrow batches BATCH_BYTES at most, so that long texts don't fill an executor's memory.

    A session with a limit of its own keeps it.
    """
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def map_texts(
    frame: DataFrame,
    apply: Callable[[pa.Array], list[pa.Array]],
    fields: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compute ``fields`` (a DDL list) from column ``text`` of every row.

    The result has the computed fields and a struct ``kept`` of the columns named in
    ``keep``, so that names in the input never clash with computed ones. ``apply`` turns
    an array of texts into one array for each field; it gets about ``slice_bytes`` of text at
    once. Nothing is shuffled.
    """
    kept = F.struct(*(F.col(f"`{name}`") for name in keep)).alias("kept")
    inside = "text" in keep
    source = frame.select(kept) if inside else frame.select(kept, "text")
    schema = T.StructType([source.schema["kept"], *T.StructType.fromDDL(fields).fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            texts = rows.field("text") if inside else batch.column(1)
            for start, length in slices(texts, slice_bytes):
                computed = apply(texts.slice(start, length))
                yield pa.RecordBatch.from_arrays([rows.slice(start, length), *computed], schema.names)

    limit_batches(frame.sparkSession)
    return source.mapInArrow(run, schema)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Arrow lists of ``counts`` consecutive values each."""
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), pa.array(values))
