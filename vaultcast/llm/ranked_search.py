"""Rank all documents for a set of search items, with the roles of query and document reversed.

The items, not the documents, are indexed. The index is small and goes to every task; the term
counts of each document stream through it once and update a short list of the best documents for
each item. The lists of all tasks are merged at the end, so no index of the documents is ever built.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultcast.llm.tables import written
from vaultcast.llm.text_arrays import LOWER, Texts, byte_sequence, byte_table, lists, map_texts

#: Documents in an item's result.
TOP = 10

#: Text of the items that are indexed, broadcast and searched for at once. More items take more blocks.
BLOCK_CHARS = 8 << 20

#: Scores held at once: documents of a chunk times items.
CHUNK_SCORES = 1 << 21

#: Stands for a missing document id, which ranks last among equal scores.
NO_ID = np.iinfo(np.int64).max

_TERM = byte_table(lambda b: b >= 128 or chr(b).isalnum())


def count_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct term of each text.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z are lower-cased.
    """
    texts = Texts(column)
    starts, ends = texts.spans(_TERM[texts.bytes])
    hashes = byte_sequence(LOWER[texts.bytes]).hashes(starts, ends)
    rows = texts.rows(starts)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return rows[first], hashes[first], np.diff(np.append(first, len(rows)))


class ItemIndex:
    """Inverted index over the terms of items: which items have a term."""

    def __init__(self, texts: list[str | None]):
        items, hashes, _ = count_terms(pa.array(texts, pa.string()))
        order = np.argsort(hashes, kind="stable")
        self.size = len(texts)
        self.terms, self.starts = np.unique(hashes[order], return_index=True)
        self.items = items[order]
        self.counts = np.diff(np.append(self.starts, len(items)))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are terms of an item, and their numbers in ``terms``."""
        if not len(self.terms):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        return known, at[known]


class BestDocuments:
    """The TOP best documents of each item so far."""

    def __init__(self, n_items: int):
        self.scores = np.zeros((n_items, TOP), np.int64)
        self.ids = np.full((n_items, TOP), NO_ID, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents with their scores (a row for each document, a column for each item)."""
        documents, items = np.nonzero(scores > np.maximum(self.scores[:, -1] - 1, 0))
        if not len(items):
            return
        # The candidates of all items are sorted together with what each item has, best first.
        touched = np.unique(items)
        item = np.concatenate((items, np.repeat(touched, TOP)))
        score = np.concatenate((scores[documents, items], self.scores[touched].ravel()))
        doc = np.concatenate((ids[documents], self.ids[touched].ravel()))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        best = rank < TOP
        self.scores[item[best], rank[best]] = score[order][best]
        self.ids[item[best], rank[best]] = doc[order][best]


def _weights(found: DataFrame, index: ItemIndex, n_documents: int) -> np.ndarray:
    """Weight of each term: rarer ones weigh more. ``found`` has a row for each document's known terms."""
    rows = found.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    having = dict(map(tuple, rows))
    weigh = lambda df: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
    return np.array([weigh(having.get(term, 0)) for term in range(len(index.terms))], np.int64)


def _search_block(documents: DataFrame, texts: list[str | None]) -> DataFrame:
    """The best documents of each task for each item: ``item`` (its number), ``doc_id`` and ``score``."""
    context = documents.sparkSession.sparkContext
    index = ItemIndex(texts)
    shared = context.broadcast(index)

    def apply(column: pa.Array) -> list[pa.Array]:
        rows, hashes, counts = count_terms(column)
        known, terms = shared.value.find(hashes)
        per_text = np.bincount(rows[known], minlength=len(column))
        return [
            pa.array(np.bincount(rows, counts, len(column)).astype(np.int64)),
            lists(terms.astype(np.int32), per_text),
            lists(counts[known].astype(np.int64), per_text),
        ]

    fields = "n_terms long, terms array<int>, counts array<long>"
    found = written(map_texts(documents, apply, fields).select("kept.doc_id", *(f.split()[0] for f in fields.split(", "))))
    n_documents, all_terms = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = context.broadcast(_weights(found, index, n_documents))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, best = shared.value, BestDocuments(shared.value.size)
        at_once = max(1, CHUNK_SCORES // max(1, index.size))
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                ids, n_terms, terms, counts = part.columns
                row = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy(zero_copy_only=False))
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                length = 10 + 90 * n_terms.to_numpy() * n_documents // max(1, all_terms)
                gain = weights.value[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
                # One entry for each item that has the term.
                items = index.counts[term]
                within = np.arange(items.sum()) - np.repeat(np.cumsum(items) - items, items)
                item = index.items[np.repeat(index.starts[term], items) + within]
                scores = np.zeros((len(part), index.size), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(row, items) * index.size + item, np.repeat(gain, items))
                best.add(ids.fill_null(NO_ID).to_numpy(), scores)
        item, rank = np.nonzero(best.scores)
        ids = best.ids[item, rank]
        columns = [pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(best.scores[item, rank])]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return found.filter("size(terms) > 0").mapInArrow(run, "item long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The TOP documents with the highest score above 0 for each item.

    Result: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A document scores for each distinct
    term that it shares with the item: more for rare terms and for repeated ones, less in a
    long document. Equal scores rank by ``doc_id``, a missing one last. Null and empty texts match nothing.
    Items that repeat both id and text count once. Rows that repeat a document are ranked one by one.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    kind = items.schema["item_id"].dataType.simpleString()
    results, block, size = None, [], 0

    def search_for(block: list) -> DataFrame:
        ids = spark.createDataFrame(
            [(number, row.item_id) for number, row in enumerate(block)], f"item long, item_id {kind}"
        )
        found = _search_block(documents, [row.text for row in block])
        order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
        return ranked.filter(F.col("rank") <= TOP).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")

    for row in items.select("item_id", "text").distinct().toLocalIterator():
        if block and size + len(row.text or "") > BLOCK_CHARS:
            found = search_for(block)
            results, block, size = found if results is None else results.unionAll(found), [], 0
        block.append(row)
        size += len(row.text or "")
    found = search_for(block)
    return found if results is None else results.unionAll(found)


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents of the folder for each benchmark item: ``item_id``, ``rank``, ``doc_id``, ``score``."""
    return search(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
