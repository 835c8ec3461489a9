"""Boilerplate of a host, on small made-up pages."""

from __future__ import annotations

from vaultcast.llm import quality_rules

MENU = [" ".join(f"{name}{n}" for n in range(10)) for name in ("home", "news", "shop", "contact")]


def body(page: int, words: int) -> str:
    return " ".join(f"p{page}w{n}" for n in range(words))


def rejected(spark, pages: list[str]) -> set[int]:
    rows = [(n, text, "host") for n, text in enumerate(pages)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    return {row.kept.doc_id for row in judged.filter("not passed").collect()}


def test_blocks_of_several_lines_are_boilerplate(spark):
    pages = ["\n".join([body(n, 5 if n < 3 else 60), *MENU]) for n in range(40)]
    assert rejected(spark, pages) == {0, 1, 2}


def test_copies_and_near_copies_are_no_boilerplate(spark):
    article = "\n".join(body(1000 + n, 15) for n in range(6))
    assert rejected(spark, [article] * 30 + [f"{article}\nprinted {n}" for n in range(30)]) == set()


def test_boilerplate_counts_on_large_hosts(spark):
    pages = ["\n".join([body(n, 5 if n < 3 else 60), *MENU]) for n in range(25)]
    assert rejected(spark, pages + [body(n, 25) for n in range(25, 2600)]) == {0, 1, 2}


def test_short_pages_with_one_menu_are_boilerplate(spark):
    assert len(rejected(spark, ["\n".join([body(n, 5), *MENU]) for n in range(100)])) == 100
