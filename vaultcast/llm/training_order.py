"""Write token sequences in a random training order, as shards of fixed-size records.

Texts become token ids, packed into sequences of equal length. A keyed permutation of the
sequence numbers gives each its slot in the training order. It is computed for a
sequence by itself, so nothing has to be shuffled to find the order, and the same key always gives the
same one. Slots are cut into ranges, each written as one file whose records
have the same size: the record of any step is found by arithmetic, and a
stopped training run goes on from there.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultcast.llm.sentence_pieces import read_content
from vaultcast.llm.tables import shared_folder, written

#: Rank file of the vocabulary in the tokenizer folder, its split pattern, and the free id that ends a text.
RANK_FILE, END_OF_TEXT = "byte_bpe_50k.tiktoken", 50256
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens of a sequence and sequences of a shard.
SEQUENCE, SHARD = 1024, 16384

#: Ids take two bytes each, lowest first. Two zero bytes end a record.
ID_BYTES, RECORD_END = 2, "\0\0"
RECORD_BYTES = SEQUENCE * ID_BYTES + len(RECORD_END)

#: Mixing steps of the permutation, and most steps that lead a number back into the range.
MIXING, WALK = 4, 64

#: Encoded words that a task remembers.
REMEMBERED = 250_000

#: A piece always begins at a space before a word, so a text may be cut there and encoded in parts.
_CUT = re.compile(r"(?= \S)")


class WordEncoder:
    """Byte-level BPE ids of texts as bytes, with a memory for frequent words."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.remembered: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        parts, remembered = [], self.remembered
        for word in _CUT.split(text):
            ids = remembered.get(word)
            if ids is None:
                ids = b"".join([i.to_bytes(ID_BYTES, "little") for i in self.encoding.encode_ordinary(word)])
                if len(remembered) < REMEMBERED and len(word) < 40:
                    remembered[word] = ids
            parts.append(ids)
        return b"".join(parts)


def pack(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token sequences: ``part``, ``number`` (from 0 in each part), ``doc_ids`` and ``tokens``.

    Texts follow each other, each ended by END_OF_TEXT, which also fills the last sequence of a
    part. A null text counts as empty and takes one token.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    size, end = SEQUENCE * ID_BYTES, END_OF_TEXT.to_bytes(ID_BYTES, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        waiting, owners, number, part, rows = bytearray(), [], 0, None, []

        def flush() -> pa.RecordBatch:
            columns = [list(column) for column in zip(*rows)] or [[]] * 4
            rows.clear()
            kinds = pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()
            names = "part", "number", "doc_ids", "tokens"
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for part, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                waiting += encoder.encode(text or "") + end
                owners.append(doc_id)
                start = 0
                while len(waiting) - start >= size:
                    rows.append((part, number, owners, bytes(waiting[start : start + size])))
                    number, start = number + 1, start + size
                    owners = [doc_id] if len(waiting) > start else []
                del waiting[:start]
                if len(rows) >= 1000:
                    yield flush()
        if waiting:
            rows.append((part, number, owners, bytes(waiting) + end * ((size - len(waiting)) // ID_BYTES)))
        yield flush()

    return documents.select(F.spark_partition_id(), "doc_id", "text").mapInArrow(
        run, "part int, number long, doc_ids array<long>, tokens binary"
    )


def slot_of(number: str | Column, count: int, key: int) -> Column:
    """Slot of a sequence: a permutation of 0 to ``count`` - 1 that depends on ``key``.

    A Feistel network permutes the cells of a nearly square grid of at least ``count`` cells.
    A number that lands outside the range goes through it again until it is inside.
    """
    height = math.isqrt(max(count, 1) - 1) + 1
    width = -(-max(count, 1) // height)

    def once(value: Column) -> Column:
        def mix(state: Column, step: Column) -> Column:
            row = F.pmod(state["row"] + F.pmod(F.xxhash64(state["column"], step, F.lit(key)), F.lit(height)), F.lit(height))
            column = F.pmod(state["column"] + F.pmod(F.xxhash64(row, step, F.lit(-key - 1)), F.lit(width)), F.lit(width))
            return F.struct(row.alias("row"), column.alias("column"))

        start = F.struct(F.floor(value / width).alias("row"), F.pmod(value, F.lit(width)).cast("long").alias("column"))
        steps = F.sequence(F.lit(1), F.lit(MIXING))
        return F.aggregate(steps, start, mix, lambda state: state["row"] * width + state["column"])

    walk = F.sequence(F.lit(1), F.lit(WALK))
    number = F.col(number) if isinstance(number, str) else number
    return F.aggregate(walk, once(number), lambda slot, _: F.when(slot < count, slot).otherwise(once(slot)))


def write_shards(documents: DataFrame, ranks: bytes, path: str, key: int = 1) -> DataFrame:
    """Write all texts to ``path`` in training order and return where each sequence is.

    The files stand in folders ``shard=<n>``. Result: ``slot``, ``shard``, ``position`` (of the record's first
    byte in the shard's file) and ``doc_ids`` (of the texts in the sequence, in order).
    """
    packed = written(pack(documents, ranks), compression="zstd")
    sizes = packed.groupBy("part").agg(F.count("*").alias("size"))
    # One row for each input partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    placed = packed.join(F.broadcast(offsets), "part").withColumn(
        "slot", slot_of(F.col("offset") + F.col("number"), packed.count(), key)
    )
    placed = placed.withColumn("shard", F.floor(F.col("slot") / SHARD))
    (
        placed.select("shard", "slot", F.col("tokens").cast("string").alias("value"))
        .repartitionByRange("shard")
        .sortWithinPartitions("shard", "slot")
        .select("shard", "value")
        .write.partitionBy("shard")
        .text(path, lineSep=RECORD_END)
    )
    return placed.select("slot", "shard", (F.col("slot") % SHARD * RECORD_BYTES).alias("position"), "doc_ids")


def read_from(spark: SparkSession, path: str, slot: int = 0) -> DataFrame:
    """``slot`` and ``tokens`` (ids) of all sequences from ``slot`` on, read back from shards at ``path``."""
    files = spark.read.format("binaryFile").load(path).filter(F.col("shard") >= slot // SHARD)
    records = F.sequence(F.lit(0).cast("long"), F.floor(F.col("length") / RECORD_BYTES) - 1)
    record = F.substring("content", (F.col("record") * RECORD_BYTES + 1).cast("int"), F.lit(SEQUENCE * ID_BYTES))
    digits = lambda i: F.conv(F.hex(F.substring(record, i, F.lit(1))), 16, 10).cast("int")
    ids = F.transform(
        F.sequence(F.lit(1), F.lit(SEQUENCE * ID_BYTES), F.lit(ID_BYTES)), lambda i: digits(i) + 256 * digits(i + 1)
    )
    return (
        files.select("shard", "content", F.explode(records).alias("record"))
        .select((F.col("shard") * SHARD + F.col("record")).alias("slot"), ids.alias("tokens"))
        .filter(F.col("slot") >= slot)
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the folder's documents in training order below the shared folder; see ``write_shards``."""
    path = os.path.join(shared_folder(spark), f"training-order-{os.urandom(8).hex()}")
    ranks = read_content(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks, path)
