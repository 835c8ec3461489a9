"""Encode texts with a SentencePiece vocabulary by a streaming Viterbi search, and decode them.

The search moves over a text once and keeps, for each end of a piece, the best way to get
there. It looks back no further than the longest piece. As soon as all ways that are still
open go through one boundary, the ids before it are final and leave the memory.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultcast.llm.text_arrays import map_texts

#: Name of the vocabulary file in the tokenizer folder.
MODEL_FILE = "piece_bpe_32k.model"

#: Score of each byte of a character that no piece covers; lower than that of any piece.
BYTE_SCORE = -30.0

#: Encoded words that a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 250_000, 40

SPACE = "▁"

NO_PIECE = (0.0, -2)
NEVER = -math.inf


class PieceModel:
    """Pieces and scores of a SentencePiece model with byte fallback and no text normalisation.

    A unigram model's scores are log-probabilities. A byte-pair model stores the rank of each
    piece instead, which becomes a log-probability by Zipf's law.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        special = lambda i: source.is_control(i) or source.is_unknown(i) or source.is_unused(i)
        self.pieces = [source.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(self.pieces[i][3:-1], 16): i for i in range(size) if source.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        ordinary = [i for i in range(size) if not special(i) and not source.is_byte(i)]
        scores = {i: source.get_score(i) for i in ordinary}
        if min(scores.values()) < -1000:
            total = math.log(sum(1 / (rank + 1) for rank in range(len(scores))))
            order = sorted(ordinary, key=lambda i: -scores[i])
            scores = {i: -math.log(rank + 1) - total for rank, i in enumerate(order)}
        #: Score and id of each piece, and of each beginning of one (id -1), where a search may go on.
        self.entries = {self.pieces[i][:end]: (0.0, -1) for i in ordinary for end in range(1, len(self.pieces[i]))}
        self.entries |= {self.pieces[i]: (scores[i], i) for i in ordinary}
        self.longest = max(map(len, self.entries))
        self.raw = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        #: Whether a piece may go on after the start of a word, other than runs of spaces.
        self.crosses_words = any(SPACE in piece.lstrip(SPACE) for piece in self.entries)
        self.remembered: dict[str, list[int]] = {}

    def search(self, text: str) -> Iterator[list[int]]:
        """Ids of the best pieces of a text whose spaces are marked, in lists that are final when given."""
        entry_of, longest, size = self.entries.get, self.longest, len(text)
        scores, ways = {0: 0.0}, {}
        committed = 0
        for start in range(size):
            score = scores[start]
            end = start + 1
            entry = entry_of(text[start:end], NO_PIECE)
            if entry is NO_PIECE or entry[1] < 0:
                raw = text[start].encode()
                if (total := score + BYTE_SCORE * len(raw)) > scores.get(end, NEVER):
                    scores[end], ways[end] = total, (start, [self.byte_ids[byte] for byte in raw])
            while entry is not NO_PIECE:
                if entry[1] >= 0 and (total := score + entry[0]) > scores.get(end, NEVER):
                    scores[end], ways[end] = total, (start, [entry[1]])
                if end == size:
                    break
                end += 1
                entry = entry_of(text[start:end], NO_PIECE)
            if start - committed >= 2 * longest:
                # Follow the open ways back until they meet.
                ends = {end for end in range(start + 1, start + longest + 1) if end in scores}
                while len(ends) > 1:
                    last = max(ends)
                    ends.remove(last)
                    ends.add(ways[last][0])
                meeting = ends.pop()
                if meeting > committed:
                    yield self._follow(ways, committed, meeting)
                    for passed in range(committed, meeting):
                        del scores[passed]
                        ways.pop(passed, None)
                    committed = meeting
        yield self._follow(ways, committed, size)

    @staticmethod
    def _follow(ways: dict[int, tuple[int, list[int]]], start: int, end: int) -> list[int]:
        """Ids on the best way from ``start`` to ``end``."""
        found = []
        while end > start:
            end, ids = ways[end]
            found += ids[::-1]
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text. The empty text has none.

        The text is taken to begin with a space. A character that is itself the mark for
        spaces is spelled in bytes, so that decoding tells them apart.
        """
        if not text:
            return []
        first, *rest = text.split(SPACE)
        result = self._encode_marked(SPACE + first.replace(" ", SPACE))
        for part in rest:
            result += [self.byte_ids[byte] for byte in SPACE.encode()]
            result += self._encode_marked(part.replace(" ", SPACE))
        return result

    def _encode_marked(self, marked: str) -> list[int]:
        """Where no piece crosses into a word, all ways meet before it. Words are then
        searched one by one, and frequent ones are remembered."""
        if self.crosses_words:
            return [piece for ids in self.search(marked) for piece in ids]
        result: list[int] = []
        remembered, spaces = self.remembered, ""
        first, *words = marked.split(SPACE)
        if first:
            result += [piece for ids in self.search(first) for piece in ids]
        for word in words:
            if not word:
                spaces += SPACE
                continue
            ids = remembered.get(word) if not spaces else None
            if ids is None:
                ids = [piece for part in self.search(spaces + SPACE + word) for piece in part]
                if not spaces and len(word) <= REMEMBERED_LENGTH and len(remembered) < REMEMBERED:
                    remembered[word] = ids
                spaces = ""
            result += ids
        if spaces:
            result += [piece for ids in self.search(spaces) for piece in ids]
        return result

    def decode(self, ids: list[int]) -> str:
        """Text of ids that ``encode`` gave."""
        raw = self.raw
        return b"".join([raw[i] for i in ids]).decode()[1:]


_loaded: dict[int, PieceModel] = {}


def _model(content: bytes) -> PieceModel:
    """The model of a vocabulary file, kept by the Python worker for its next task."""
    key = hash(content)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceModel(content)
    return _loaded[key]


def read_content(spark: SparkSession, path: str) -> bytes:
    """Content of a vocabulary file, from any file system that Spark reads."""
    path = path if "://" in path else f"file://{os.path.abspath(path)}"
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def default_model() -> str:
    """The vocabulary MODEL_FILE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(documents: DataFrame, model: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of every text.

    Result: ``kept`` (struct of the columns in ``keep``), ``ids``, and ``exact``: whether the decoded
    ids give the text again. A null or empty text has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def apply(column: pa.Array) -> list[pa.Array]:
        pieces = _model(shared.value)
        texts = [text or "" for text in column.to_pylist()]
        ids = [pieces.encode(text) for text in texts]
        exact = [pieces.decode(own) == text for own, text in zip(ids, texts)]
        return [pa.array(ids, pa.list_(pa.int32())), pa.array(exact)]

    return map_texts(documents, apply, "ids array<int>, exact boolean", keep)


def decode_texts(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the texts of its token ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(lambda own: _model(shared.value).decode(list(own)))

    return encoded.withColumn("decoded", decode(F.coalesce(ids, F.array().cast("array<int>"))))


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document of the folder: ``doc_id``, ``ids``, ``n_tokens`` and ``exact``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(documents, read_content(spark, default_model())).select(
        "kept.doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "exact"
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their columns, and their token ids as ``token_ids``."""
    encoded = encode_texts(docs, read_content(spark, default_model()), tuple(docs.columns))
    return encoded.select(*(f"kept.`{name}`" for name in docs.columns if name != "token_ids"), F.col("ids").alias("token_ids"))
