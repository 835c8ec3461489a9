"""Corpus operators against plain versions of the same rules, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vaultcast.llm import (
    decontamination,
    licence_scan,
    line_dedup,
    quality_classifier,
    quality_rules,
    repeats,
    sentence_pieces,
    shingle_join,
    toxicity,
    training_order,
)
from vaultcast.llm.classifier_data import is_held_out

VOCABULARY = [a + b for a in ("ba", "do", "fi", "lu", "né", "so", "Ty") for b in ("k", "ra", "sti", "von", "ß.", "x,")]


def prose(seed: int, count: int) -> str:
    random.seed(seed)
    return " ".join(random.choice(VOCABULARY) + ("\n" if random.random() < 0.05 else "") for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Prose with copies, near copies, shared passages, repetition, and odd texts."""
    base = [prose(seed, 40 + 25 * seed) for seed in range(12)]
    near = [text.replace("fiv", "zz", 1) + " end" for text in base[5:9]]
    shared = [prose(50 + n, 30) + " " + base[9][100:700] + " " + prose(60 + n, 30) for n in range(4)]
    odd = [None, "", " \n\t ", "one", "two words", "ha " * 150, "\n".join(["same line here"] * 40), prose(99, 6000), "日本語" * 120]
    return base + base[:2] + near + shared + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts as a table with extra columns whose names the operators use, too."""
    rows = [(n, text, f"site{n % 3}" if n % 7 else None, n, "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, kept string").repartition(3)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_near_duplicates(documents, texts, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[n : n + size]) for n in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(text) for text in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for a, own in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if own and 100 * len(own & other) >= percent * len(own | other):
                    group[a] = group[b] = min(group[a], group[b])
    grouped = shingle_join.group_near_duplicates(documents, shingle_join.Likeness(size, percent))
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in grouped.collect()}
    assert found == {n: (len(sets[n]), group[n]) for n in range(len(sets))}


@pytest.mark.parametrize("comparisons", [20, 10_000_000])
def test_near_duplicates_of_a_template(spark, monkeypatch, comparisons):
    """Only texts with the same last word but one are linked, although all share most of their words."""
    monkeypatch.setattr(shingle_join, "GROUP_COMPARISONS", comparisons)
    rows = []
    for family in range(20):
        stem = " ".join(f"w{family}x{n}" for n in range(23))
        rows += [(100 * family + n, f"{stem} kind{n % 25} item{n}") for n in range(100)]
    found = shingle_join.group_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), shingle_join.Likeness(4, 85)
    ).collect()
    assert {row.doc_id: row.component_id for row in found} == {n: n // 100 * 100 + n % 100 % 25 for n, _ in rows}


def test_pairs_of_a_group_are_ruled_out_by_sketch(spark, monkeypatch):
    """No pair that links is lost, and long texts without a common phrase never get to be compared."""
    monkeypatch.setattr(shingle_join, "PAIRS_AT_ONCE", 5)
    likeness = shingle_join.Likeness(4, 85)
    texts = []
    for number, length in enumerate([30, 33, 60, 500, 2003, 2004, 7000, 8000]):
        words = [f"w{number}x{n}" for n in range(length)]
        texts += [" ".join(words), " ".join(words[:-1]), " ".join(words[: length // 2])]
    rows = [(n, text, 7, n, 23) for n, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, word long, piece long, main long")
    fields = "set_id long, shingles array<long>, bits array<long>, fine array<long>"
    keep = ("doc_id", "word", "piece", "main")
    sets = shingle_join.map_texts(documents, likeness.describe, fields, keep)
    group = sets.selectExpr("kept.word", "kept.doc_id AS member", "kept.piece", "kept.main", "size(shingles) AS size", "bits", "fine")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        found = {(row.hub, row.member) for row in shingle_join.possible_links(group, likeness).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {(n, n + 1) for n in range(0, len(texts), 3)}


def test_repeats(documents, texts):
    raw = [(text or "").encode() for text in texts]
    windows = Counter(text[n : n + 200] for text in raw for n in range(len(text) - 199))
    for row in repeats.remove_repeats(documents).collect():
        text, marked = raw[row.doc_id], set()
        for start in range(len(text) - 199):
            if windows[text[start : start + 200]] > 1:
                marked.update(range(start, start + 200))
        assert bytes(row.left) == bytes(byte for n, byte in enumerate(text) if n not in marked)
        assert sum(span.end - span.start for span in row.removed) == len(marked)


def test_windows_of_large_groups_are_counted(documents, monkeypatch):
    usual = {row.doc_id: row.removed for row in repeats.remove_repeats(documents).collect()}
    monkeypatch.setattr(repeats, "LARGEST_GROUP", 1)
    assert {row.doc_id: row.removed for row in repeats.remove_repeats(documents).collect()} == usual


def test_decontamination(spark, documents, texts):
    items = {"a": texts[9][50:400], "b": "two words", "c": prose(70, 30), "d": None, "e": "ha " * 14}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    for row in decontamination.find_hits(documents, benchmark).collect():
        words, hits, found = split(texts[row.kept.doc_id]), set(), set()
        for item, text in items.items():
            own = split(text)
            size = min(13, len(own))
            windows = {tuple(own[n : n + size]) for n in range(len(own) - size + 1)} if own else set()
            for start in range(len(words) - size + 1):
                if tuple(words[start : start + size]) in windows:
                    hits.update(range(start, start + size))
                    found.add(item)
        assert (row.n_words, row.hits, row["items"]) == (len(words), sorted(hits), sorted(found))


def test_decontamination_in_several_passes(spark, documents, texts, monkeypatch):
    benchmark = spark.createDataFrame([("a", texts[9][50:400]), ("b", texts[9][300:600])], "item_id string, text string")
    usual = {row.kept.doc_id: row[1:] for row in decontamination.find_hits(documents, benchmark).collect()}
    monkeypatch.setattr(decontamination, "PASS_BYTES", 10)
    assert {row.kept.doc_id: row[1:] for row in decontamination.find_hits(documents, benchmark).collect()} == usual
    # Rows that share an id and the number of words stay apart, and repeated rows stay.
    rows = [(1, texts[9]), (1, texts[9]), (1, texts[9][::-1]), (None, None), (None, None)]
    found = decontamination.find_hits(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(len(row["items"]) for row in found) == [0, 0, 0, 2, 2]


def test_quality_measures(documents, texts):
    for row in quality_rules.judge(documents).collect():
        text = texts[row.kept.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {n + k for n, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert row.passed == (not row.base_failed)


def test_host_boilerplate_depletes_documents(spark):
    notice = "Home | News | Contact | all rights are reserved by the owner of this site and nobody else at all"
    rows = [(n, f"{notice}\n{prose(n, 8 if n < 5 else 60)}", "host") for n in range(60)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {row.kept.doc_id for row in judged.filter("not passed").collect()} == {0, 1, 2, 3, 4} & {
        n for n, text, _ in rows if (len(text.split()) - len(notice.split())) < 0.3 * len(text.split())
    } | {row.kept.doc_id for row in judged.filter("base_failed").collect()}
    assert judged.filter("words_left = n_words").count() == 0


@pytest.mark.parametrize("known_lines", [0, 500_000])
def test_widespread_lines_go(spark, monkeypatch, known_lines):
    monkeypatch.setattr(line_dedup, "SMALL_ROWS", known_lines)
    rows = [(n, f"{prose(n, 30)}\nSubscribe to our letter\n{prose(100 + n, 30)}\nNine sites only", f"s{n}") for n in range(9)]
    rows += [(9, f"{prose(9, 40)}\nsubscribe  to our LETTER", "s9"), (10, "Subscribe to our letter", "s10"), (11, None, "s1")]
    stripped = line_dedup.strip_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {row.doc_id: row.text for row in stripped.collect()}
    expected = {n: text and re.sub(r"(?i)(^|\n)subscribe +to our letter", "", text) for n, text, _ in rows}
    assert found == expected


def test_pages_of_boilerplate_lose_it_and_copied_articles_stay(spark):
    """The pages are made up for the test."""
    notice = "\n".join(" ".join(f"notice{line}x{n}" for n in range(12)) for line in range(3))
    article = "\n".join(prose(300 + n, 20).replace("\n", " ") for n in range(8))
    own = [" ".join(f"p{n}w{k}" for k in range(60 if n else 8)) for n in range(12)]
    rows = [(n, f"{text}\n{notice}", f"s{n}") for n, text in enumerate(own)]
    rows += [(20 + n, f"{article}\nSeen on s{n}", f"s{n}") for n in range(12)]
    stripped = line_dedup.strip_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {row.doc_id: row.text for row in stripped.collect()} == {
        n: own[n] if n < 20 else text for n, text, _ in rows
    }


@pytest.mark.parametrize("known_lines", [0, 500_000])
def test_short_pages_with_one_menu_lose_it(spark, monkeypatch, known_lines):
    """Columns named like those of the join stay."""
    monkeypatch.setattr(line_dedup, "SMALL_ROWS", known_lines)
    menu = " ".join(f"menu{n}" for n in range(40))
    rows = [(n, f"{' '.join(f'p{n}w{k}' for k in range(5))}\n{menu}", f"s{n}", n, "x") for n in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int, _content string")
    found = line_dedup.strip_lines(table).collect()
    assert {row.doc_id: (row.text, row._id, row._content) for row in found} == {
        n: (text.split("\n")[0], n, "x") for n, text, *_ in rows
    }


def test_sentence_pieces_round_trip(spark, documents, texts):
    model = sentence_pieces.read_content(spark, sentence_pieces.default_model())
    encoded = sentence_pieces.encode_texts(documents, model)
    assert encoded.filter("not exact").count() == 0
    decoded = sentence_pieces.decode_texts(encoded, model).collect()
    assert {row.kept.doc_id: row.decoded for row in decoded} == {n: text or "" for n, text in enumerate(texts)}


def test_streaming_search_equals_search_by_words(spark):
    pieces = sentence_pieces.PieceModel(sentence_pieces.read_content(spark, sentence_pieces.default_model()))
    for text in [prose(5, 200), "  two   spaces ", "▁ mark ▁▁", "a" * 500, "\x00\U0001f600 é"]:
        by_words = pieces.encode(text)
        pieces.crosses_words = True
        assert pieces.encode(text) == by_words
        assert pieces.decode(by_words) == text
        pieces.crosses_words = False


def test_licences(spark):
    texts = [
        "Some words.\nReleased under the MIT License.\nMore words.",
        "released under   the MIT licence",
        "\n".join(re.sub(r"\s+", " ", licence_scan.LICENCES["MIT"][3])[n : n + 80] for n in range(0, 1100, 80)),
        "Nothing of that kind is said here",
        None,
        "",
    ]
    rows = licence_scan.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.licence for row in rows if row.similarity == 1} == {0: "MIT"}
    assert {row.doc_id for row in rows} == {0, 2}


PARAGRAPHS = {
    "MIT": ["The above copyright notice and", 'THE SOFTWARE IS PROVIDED "AS IS"'],
    "Apache-2.0": ["You may obtain a copy", "Unless required by", "See the License for"],
    "GPL-2.0": ["This program is distributed"],
    "GPL-3.0": ["This program is distributed"],
    "LGPL-3.0": ["This library is distributed"],
    "BSD-3-Clause": ["1. ", "2. ", "3. ", "THIS SOFTWARE IS"],
}


@pytest.mark.parametrize("licence", PARAGRAPHS)
def test_licence_texts_in_paragraphs(spark, licence):
    """Each licence stands in its usual layout between paragraphs of another kind."""
    text = re.sub(r"\s+", " ", max(licence_scan.LICENCES[licence], key=len))
    for start in PARAGRAPHS[licence]:
        assert start in text
        text = text.replace(f" {start}", f"\n\n{start}", 1)
    around = [prose(n, 60).replace("\n", " ") for n in range(2)]
    table = spark.createDataFrame([(1, "\n\n".join([around[0], text, around[1]]))], "doc_id long, text string")
    best = max(licence_scan.find_licences(table).collect(), key=lambda row: (row.similarity, len(row.passage)))
    assert (best.licence, best.similarity, best.passage) == (licence, 1.0, text)


def test_training_order(spark, documents, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD", 7)
    ranks = (training_order.os.path.join(training_order.os.environ["TOKENIZER_DIR"], training_order.RANK_FILE))
    content = sentence_pieces.read_content(spark, ranks)
    order = training_order.write_shards(documents, content, f"file://{tmp_path}/shards").collect()
    assert sorted(row.slot for row in order) == list(range(len(order)))
    read = {row.slot: row.tokens for row in training_order.read_from(spark, f"file://{tmp_path}/shards").collect()}
    assert sorted(read) == list(range(len(order)))
    encoding = training_order.WordEncoder(content).encoding
    wanted = sum(len(encoding.encode_ordinary(text or "")) for text in texts)
    assert sum(token != training_order.END_OF_TEXT for tokens in read.values() for token in tokens) == wanted
    assert {row.slot for row in training_order.read_from(spark, f"file://{tmp_path}/shards", 8).collect()} == set(range(8, len(order)))


@pytest.mark.parametrize("count", [1, 2, 3, 10, 97, 1000])
def test_slots_are_a_permutation(spark, count):
    slots = [row[0] for row in spark.range(count).select(training_order.slot_of("id", count, 3)).collect()]
    assert sorted(slots) == list(range(count))


def test_classifiers_on_held_out_documents(spark):
    """Insults and symbols are made up for the test and decide the labels."""
    rows = []
    for n in range(900):
        text, toxic, bad = prose(n, 60), n % 5 == 0, n % 4 == 0
        text = f"{text[:90]} grobian {text[90:]}" if toxic else text
        rows.append((n, text.replace(" ", " $$$ ") if bad else text, int(not bad), int(toxic)))
    table = spark.createDataFrame([*rows, (900, None, 1, 0), (901, "", None, None)], "doc_id long, text string, quality int, toxic int")
    documents, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    held_out = table.filter(is_held_out()).select("doc_id", "quality", "toxic")
    toxic = toxicity.find_passages(documents, toxicity.train(documents, labels)).select("kept.doc_id", "score")
    assert toxic.count() == 902 and toxic.filter("score between 0 and 1").count() == 902
    assert toxic.join(held_out, "doc_id").filter("(score >= 0.3) != (toxic = 1)").count() == 0
    quality = quality_classifier.score(documents, quality_classifier.train(documents, labels))
    assert quality.count() == 902
    assert quality.join(held_out, "doc_id").filter("doc_id < 900 and (score >= 0.7) != (quality = 1)").count() == 0


def test_best_runs():
    import numpy as np

    assert toxicity.best_runs(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_empty_table(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = sentence_pieces.read_content(spark, sentence_pieces.default_model())
    assert shingle_join.group_near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert decontamination.find_hits(none, benchmark).count() == 0
    assert quality_rules.judge(none).count() == line_dedup.strip_lines(none).count() == 0
    assert licence_scan.find_licences(none).count() == sentence_pieces.encode_texts(none, model).count() == 0
    assert toxicity.find_passages(none, toxicity.train(none, labels)).count() == 0
    assert quality_classifier.score(none, quality_classifier.train(none, labels)).count() == 0


def test_copies_count_once_in_toxicity(spark):
    """The insult is made up for the test."""
    rows = [(n, prose(n, 20) + (" grobian" if n % 3 == 0 else ""), int(n % 3 == 0)) for n in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    documents, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    once = toxicity.train(documents, labels)
    assert (toxicity.train(documents.unionAll(documents), labels).scores == once.scores).all()
