"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from vaultcast.llm import collocations

WORDS = ["of", "the", "New", "york", "city", "hall\tand", "état", "x-1", "so,", "end.", "a\nb"]


def expected(rows: list[tuple], top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[n : n + size]) for n in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= 30}
        longest = Counter()
        for phrase, n in frequent.items():
            inside = {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}
            for part in inside:
                longest[part] = max(longest[part], n)
        scored = []
        for phrase, a in frequent.items():
            if 100 * longest[phrase] >= 80 * a:
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    random.seed(8)
    fixed = ["new york city hall", "state of the art", "of the", "the the the the the"]
    texts = []
    for _ in range(400):
        parts = random.choices(WORDS, k=random.randrange(40)) + random.choices(fixed, k=2)
        random.shuffle(parts)
        texts.append(" ".join(parts))
    texts += [None, "", " , ", *texts[:30], "far out " * 3000]
    return [(n, text, (None, "en", "en", "fr")[n % 4]) for n, text in enumerate(texts)]


@pytest.mark.parametrize("bits", [1 << 26, 1 << 15])
def test_collocations(spark, rows, monkeypatch, bits):
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    monkeypatch.setattr(collocations, "TOP", 25)
    documents = spark.createDataFrame(rows, "n long, text string, lang string").repartition(5)
    found = sorted(map(tuple, collocations.find_collocations(documents).collect()))
    assert found == expected(rows, 25) and len(found) > 40


def test_rare_phrases_and_no_rows(spark, rows):
    documents = spark.createDataFrame(rows[:5], "n long, text string, lang string")
    assert collocations.find_collocations(documents).count() == 0
    assert collocations.find_collocations(documents.limit(0)).count() == 0


def test_phrases_are_shuffled_by_half_a_hash(spark, rows):
    documents = spark.createDataFrame(rows, "n long, text string, lang string")
    counts = collocations._hash_counts(documents, spark.sparkContext.broadcast([]), 1)
    assert dict(counts.dtypes)["phrase"] == "int"
    assert counts.agg({"n": "sum"}).first()[0] == sum(row[6] for row in {r[0]: r for r in expected(rows, 1)}.values())
