"""Pack documents into as few token sequences of a fixed size as possible.

Only the lengths of documents matter for packing, and a sequence has few of them. The driver
therefore packs a table of counts by length: it fills one sequence greedily, then replaces the
smallest document in it by two others that fill the room better, and repeats the finished
pattern while documents of its lengths are left. Spark numbers the documents of each length and
looks up their places. The plan has the same size for a thousand documents and for a trillion.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultcast.llm.sentence_pieces import read_content
from vaultcast.llm.tables import written
from vaultcast.llm.text_arrays import lists, map_texts

#: Vocabulary in the tokenizer folder, and the id that ends every document.
TOKENIZER_FILE, END_OF_DOCUMENT = "word_bpe_49k.json", 0

#: Most tokens of a sequence.
SEQUENCE_TOKENS = 2048

#: Encoded words that a Python worker remembers, and words encoded at once.
REMEMBERED, ENCODED_AT_ONCE = 1_000_000, 500

#: Bytes of text whose distinct words are looked up together.
LOOKED_UP_BYTES = 4 << 20

#: Documents of one length that one task numbers.
NUMBERED_ROWS = 200_000


class WordTokenizer:
    """Ids of texts by a vocabulary that never joins characters across white space.

    Words repeat, so each distinct one is encoded once. Cutting a text at blanks, and between a
    letter and a full stop or the like, changes no id, as the vocabulary splits there itself.
    Marks of special tokens like ``<|endoftext|>`` are not among these.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(content.decode())
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for piece, number in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids_of_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and their number for each word."""
        encode = lambda texts: [
            np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        parts, counts = [], []
        for start in range(0, len(words), ENCODED_AT_ONCE):
            some = words[start : start + ENCODED_AT_ONCE]
            if all(map(str.isalpha, some)):
                (together,) = encode(["\n".join(some)])
                ends = np.flatnonzero(self.ends_word[together])
                if len(ends) == len(some):
                    parts.append(together)
                    counts.append(np.diff(ends, prepend=-1))
                    continue
            each = encode(some)
            parts += each
            counts.append(np.array([len(ids) for ids in each], np.int64))
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.concatenate([np.zeros(0, np.int64), *counts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and their number for each text. A null text counts as empty."""
        spaced = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        spaced = pc.replace_substring_regex(spaced, r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?#$%&*])", r"\1 \2")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        if len(self.places) > REMEMBERED:
            self._forget()
        distinct, places = words.dictionary.to_pylist(), self.places
        new = sorted((word for word in distinct if word not in places), key=str.isalpha)
        if new:
            ids, counts = self._ids_of_each(new)
            places.update(zip(new, range(len(places), len(places) + len(new))))
            self.ids = np.concatenate((self.ids, ids))
            self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(counts)))
        place = np.array([places[word] for word in distinct], np.int64)[words.indices.to_numpy()]
        starts, counts = self.bounds[place], self.bounds[place + 1] - self.bounds[place]
        before = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(starts - before[:-1], counts) + np.arange(before[-1])]
        return ids, np.diff(before[split.offsets.to_numpy() - split.offsets[0].as_py()])


_loaded: dict[int, WordTokenizer] = {}


def _tokenizer(content: bytes) -> WordTokenizer:
    """The tokenizer of a vocabulary file, kept with its words by the Python worker for its next task."""
    key = hash(content)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordTokenizer(content)
    return _loaded[key]


def cut_documents(documents: DataFrame, tokenizer: bytes, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token pieces of documents: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``.

    A document's ids are followed by END_OF_DOCUMENT and cut only where they exceed ``size``.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers, which
    are added as ``ids`` on request. A null or empty text gives one piece of one id. Rows that
    repeat an id are documents of their own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def apply(texts: pa.Array) -> list[pa.Array]:
        ids, counts = _tokenizer(shared.value).encode(texts)
        ids = np.insert(ids, np.cumsum(counts), END_OF_DOCUMENT).astype("<u4")
        counts = counts + 1
        n_pieces = -(-counts // size)
        first = np.cumsum(n_pieces) - n_pieces
        piece = np.arange(n_pieces.sum()) - np.repeat(first, n_pieces)
        start = piece * size
        length = np.minimum(np.repeat(counts, n_pieces) - start, size)
        ends = np.cumsum(length)
        sums = np.array([zlib.crc32(ids[end - n : end]) for end, n in zip(ends.tolist(), length.tolist())], np.int64)
        fields = [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums)]
        names = ["piece", "start", "length", "ids_crc32"]
        if with_ids:
            fields, names = [*fields, lists(ids.astype(np.int32), length)], [*names, "ids"]
        return [pa.ListArray.from_arrays(np.append(first, len(piece)).astype(np.int32), pa.StructArray.from_arrays(fields, names))]

    element = "piece: int, start: long, length: long, ids_crc32: long" + ", ids: array<int>" * with_ids
    pieces = map_texts(documents, apply, f"pieces array<struct<{element}>>", slice_bytes=LOOKED_UP_BYTES)
    return pieces.select("kept.doc_id", F.inline("pieces"))


def _best_two(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two lengths with documents ``left`` that fill ``room`` best."""
    there = left > 0
    for total in range(min(room, 2 * (len(left) - 1)), 1, -1):
        small = np.arange(max(1, total - len(left) + 1), total // 2 + 1)
        fits = there[small] & there[total - small]
        if total % 2 == 0 and len(small):
            fits[-1] = left[total // 2] > 1
        if fits.any():
            a = int(small[fits.argmax()])
            return total - a, a
    return None


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Patterns that pack ``counts`` documents of each length: their lengths, and how many sequences have them."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns = []
    while left.any():
        pattern, gap = [], size
        while len(fitting := np.flatnonzero(left[1 : gap + 1])):
            length = int(fitting[-1]) + 1
            taken = min(gap // length, int(left[length]))
            pattern += [length] * taken
            left[length] -= taken
            gap -= taken * length
        while gap and len(pattern) > 1:
            smallest = pattern[-1]
            two = _best_two(left, gap + smallest)
            if two is None or sum(two) <= smallest:
                break
            pattern[-1:] = two
            left[smallest] += 1
            left[list(two)] -= 1 if two[0] != two[1] else 2
            gap += smallest - sum(two)
            pattern.sort(reverse=True)
        used = Counter(pattern)
        times = 1 + min(int(left[length]) // uses for length, uses in used.items())
        for length, uses in used.items():
            left[length] -= uses * (times - 1)
        patterns.append((pattern, times))
    return patterns


def _places(patterns: list[tuple[list[int], int]]) -> np.ndarray:
    """For runs of documents of one length: length, number of the first one, its sequence and offset, sorted."""
    numbered: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, numbered[length], sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add to a written table of pieces with a ``length`` (1 to ``size``) their ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Documents of a
    frequent length are numbered by several tasks.
    """
    columns = pieces.columns
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, size)))
    groups = F.create_map(*(F.lit(n) for length, count in counts.items() for n in (length, 1 + count // NUMBERED_ROWS)))
    group = F.pmod(F.xxhash64(*columns), groups[F.col("length")]) if counts else F.lit(0).cast("long")
    grouped = pieces.select(F.struct(*columns).alias("row"), "length", group.alias("group"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "group").count()
    firsts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("length", "group").orderBy("row")) - 1
    numbered = grouped.withColumn("inside", inside).join(firsts, ["length", "group"]).select(
        "row", "length", (F.col("first") + F.col("inside")).alias("number")
    )

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        # Both numbers fit in one key: lengths are small.
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            run = places[np.searchsorted(keys, (length << 48) + number, side="right") - 1]
            found = [pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *found], ["row", "sequence_id", "offset"])

    schema = f"row {grouped.schema['row'].dataType.simpleString()}, sequence_id long, offset long"
    return numbered.mapInArrow(find, schema).select("row.*", "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All pieces of the documents (see ``cut_documents``) with their ``sequence_id`` and ``offset``."""
    return place_pieces(written(cut_documents(documents, tokenizer, size)), size)


def token_sequences(documents: DataFrame, packed: DataFrame, tokenizer: bytes, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and ``lengths`` of the documents in it."""
    key = ["doc_id", "piece", "ids_crc32"]
    pieces = cut_documents(documents, tokenizer, size, with_ids=True).select(*key, "ids").dropDuplicates(key)
    same = F.lit(True)
    for name in key:
        same &= pieces[name].eqNullSafe(packed[name])
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        packed.join(pieces, same)
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.length").alias("lengths"))
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of the folder's documents is packed.

    One row for each piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.
    """
    tokenizer = read_content(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
