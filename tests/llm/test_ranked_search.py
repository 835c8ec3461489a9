"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re

import pytest

from vaultcast.llm import ranked_search

WORDS = ["river", "Stone", "café", "under,", "moon.", "it's", "9th\n", "glass_door", "ÜBER", "a-b"]


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(documents: dict[int, str | None], items: dict[int, str | None]) -> list[tuple]:
    own = {doc: terms(text) for doc, text in documents.items()}
    n_docs, all_terms = sum(map(bool, own.values())), sum(map(len, own.values()))
    result = []
    for item, text in items.items():
        scored = []
        for doc, words in own.items():
            score = 0
            length = 100 - 90 + 90 * len(words) * n_docs // all_terms
            for term in set(terms(text)) & set(words):
                df, tf = sum(term in other for other in own.values()), words.count(term)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * length))
            if score > 0:
                scored.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:10], 1)]
    return result


@pytest.fixture(scope="module")
def tables():
    random.seed(3)
    texts = [" ".join(random.choices(WORDS, range(1, 11), k=random.randrange(1, 60))) for _ in range(150)]
    documents = dict(enumerate([None, "", " ,\n", "moon " * 4000, *texts, *texts[:40], "日本語 " * 50]))
    items = {1: "River of stone", 2: None, 3: "", 4: "nothing shared", 5: " ".join(WORDS), 6: "日本語 9TH moon moon", 7: "café"}
    return documents, items


def frames(spark, documents, items):
    rows = [(n, text, 1) for n, text in documents.items()]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4),
        spark.createDataFrame(list(items.items()), "item_id int, text string"),
    )


@pytest.mark.parametrize("block", [8 << 20, 20])
def test_ranked_search(spark, tables, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(ranked_search, "CHUNK_SCORES", 100)
    documents, items = frames(spark, *tables)
    found = ranked_search.search(documents, items.unionAll(items))
    assert sorted(map(tuple, found.collect())) == expected(*tables)


def test_missing_ids_and_no_rows(spark, tables):
    documents, items = frames(spark, {1: "moon", 2: "sun"}, {1: "moon"})
    unnamed = documents.selectExpr("if(doc_id = 1, null, doc_id) as doc_id", "text")
    found = ranked_search.search(unnamed.unionAll(documents.select("doc_id", "text")), items).collect()
    assert [(row.rank, row.doc_id) for row in found] == [(1, 1), (2, None)]
    assert ranked_search.search(documents.limit(0), items).count() == 0
    assert ranked_search.search(documents, items.limit(0)).count() == 0
