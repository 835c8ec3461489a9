"""Packing of documents into token sequences, against the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vaultcast.llm import packing
from vaultcast.llm.sentence_pieces import read_content

ODD = [
    None,
    "",
    " \n ",
    "Don't stop. It's 'Sam's, isn't it?no",
    "J̌ana İstanbul Ångström été",
    "a<|endoftext|>b <|ENDOFTEXT|> x",
    "tabs\there\r\nand   blanks too",
    "日本語" * 900,
    "price $3.50,4 e.g. a@b.cd http://x.yz/?q=1;2",
    "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return read_content(spark, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def texts():
    random.seed(4)
    words = ["river", "Stone", "café", "under,", "moon.", "it's", "9th\n", "glass", "über"]
    return [*ODD, *(" ".join(random.choices(words, k=random.choice((3, 40, 300, 1500)))) for _ in range(80))]


def test_every_piece_has_the_tokenizers_ids_and_a_place(spark, tokenizer, texts):
    encoder = Tokenizer.from_str(tokenizer.decode())
    ids = [encoder.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(3)
    packed = packing.pack_documents(documents, tokenizer)
    found = packed.collect()
    expected = {
        (n, start // 2048, start, len(part), zlib.crc32(np.array(part, "<u4")))
        for n, own in enumerate(ids)
        for start in range(0, len(own), 2048)
        for part in [own[start : start + 2048]]
    }
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)

    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length, row.doc_id, row.start))
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length, *_ in sorted(parts)])
        assert [offset for offset, *_ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= sum(map(len, ids)) / 2048 + 2

    for row in packing.token_sequences(documents, packed, tokenizer).collect():
        parts = sorted(sequences[row.sequence_id])
        assert row.ids == [i for _, length, doc, start in parts for i in ids[doc][start : start + length]]


def test_words_are_encoded_once_whatever_mark_follows(tokenizer):
    text = "stone*** stone, été& été. stone### b<|endoftext|>"
    words = packing._tokenizer(tokenizer)
    ids, _ = words.encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(tokenizer.decode()).encode(text, add_special_tokens=False).ids
    assert {"stone", "été", "***", "b<|endoftext|>"} <= set(words.places) and "stone***" not in words.places
    # The next task of this Python process goes on with the same words.
    assert packing._tokenizer(tokenizer) is words


def test_repeated_rows_and_no_rows(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_ROWS", 10)
    documents = spark.createDataFrame([(1, "the same text")] * 50 + [(None, "no id")], "doc_id long, text string")
    found = packing.pack_documents(documents, tokenizer).collect()
    assert len({(row.sequence_id, row.offset) for row in found}) == 51
    assert packing.pack_documents(documents.limit(0), tokenizer).count() == 0


def test_two_documents_replace_the_smallest():
    # Greedy filling leaves 10 - 6 - 3 = 1 free; 2 + 2 in place of 3 leave nothing.
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_plans_stay_small_and_close_to_the_bound():
    random.seed(1)
    counts = {length: random.randrange(10**9) for length in range(1, 2049)}
    patterns = packing.plan_sequences(counts)
    packed = defaultdict(int)
    for pattern, times in patterns:
        assert sum(pattern) <= 2048
        for length in pattern:
            packed[length] += times
    assert packed == counts and len(patterns) < 20_000
    assert sum(times for _, times in patterns) <= 1.01 * sum(n * length for length, n in counts.items()) / 2048 + 1
