"""Spelling, classes and stock of items, delivery runs and forecast ranges, on made-up sales."""

from __future__ import annotations

import datetime as dt

import pytest

from vaultcast.operators import assortment, cleaning, forecast
from vaultcast.sources.feed import SOURCE_SCHEMA

FORECAST_SCHEMA = "item_type string, supplier_group string, period_date date, forecast_retail_sales double"
TESTED_SCHEMA = "item_type string, supplier_group string, retail_sales double, predicted double"


def stage_of(spark, rows):
    """Stage rows of (year, month, supplier, code, description, type, sales, transfers)."""
    texts = [tuple(None if value is None else str(value) for value in (*row, 0)) for row in rows]
    return cleaning.clean_sales(spark.createDataFrame(texts, SOURCE_SCHEMA), dt.datetime(2024, 1, 1))


def test_missing_texts_come_from_the_items_other_rows(spark):
    stage = stage_of(
        spark,
        [
            (2020, 1, "Weiß", "a1", "Red", "wine", 1, 0),
            (2020, 1, "WEISS", "A1", "blue", "WINE", 1, 0),
            (2020, 2, None, "a1", None, "", 2, 0),
            (2020, 3, "Other", "a1", "Red", "Wine", 3, 0),
            (2020, 4, "Weiß", "a1", "Blue", "Wine", 3, 0),
            (2020, 1, None, None, None, None, 5, 0),
            (2020, 1, "Known", None, "Known", "Known", 5, 0),
            (2020, 1, None, "lone", None, "Beer", 5, 0),
        ],
    )
    found = {
        (row.cal_month_num, row.supplier, row.item_code, row.item_description, row.item_type, row.stage_rows)
        for row in assortment.conform_sales(stage).collect()
    }
    assert found == {
        (1, "WEISS", "A1", "BLUE", "WINE", 2),
        (2, "WEISS", "A1", "BLUE", "WINE", 1),
        (3, "OTHER", "A1", "RED", "WINE", 1),
        (4, "WEISS", "A1", "BLUE", "WINE", 1),
        (1, "UNKNOWN_SUPPLIER", "UNKNOWN_ITEM", "UNKNOWN_DESCRIPTION", "UNKNOWN_TYPE", 1),
        (1, "KNOWN", "UNKNOWN_ITEM", "KNOWN", "KNOWN", 1),
        (1, "UNKNOWN_SUPPLIER", "LONE", "UNKNOWN_DESCRIPTION", "BEER", 1),
    }


def test_changes_between_complete_years(spark):
    rows = [(2020 + n // 12, n % 12 + 1, "Steady", "s", "", "", 1, 0) for n in range(30)]
    rows += [(2020, 5, "Mixed", "old", "", "", 7, 0), (2020, 5, "Mixed", "both", "", "", 2, 0)]
    rows += [(2021, 5, "Mixed", "both", "", "", 3, 0), (2021, 6, "Mixed", "new", "", "", 0, 0)]
    rows += [(2020, 5, "Gone", "g", "", "", 4, 0), (2022, 1, "Late", "l", "", "", 4, 0)]
    result = assortment.explain_sales_change(assortment.conform_sales(stage_of(spark, rows))).collect()
    assert {tuple(row) for row in result} == {
        ("STEADY", 2021, 12.0, 12.0, 0, 0, 1, 0.0, 0.0, 12.0, 12.0),
        ("MIXED", 2021, 3.0, 9.0, 1, 1, 1, 0.0, 7.0, 3.0, 2.0),
        ("GONE", 2021, 0.0, 4.0, 0, 1, 0, 0.0, 4.0, 0.0, 0.0),
    }


@pytest.mark.parametrize("block", [1, 2, 100_000])
def test_classes_by_share(spark, monkeypatch, block):
    monkeypatch.setattr(assortment, "RANK_BLOCK", block)
    sales = {"a": 50, "b": 30, "c": 10, "d": 10, "e": 0, "f": -5, "old": 900, None: 900}
    stage = stage_of(spark, [(2019 if code == "old" else 2020, 1, "S", code, "", "", n, 0) for code, n in sales.items()])
    result = assortment.range_review(assortment.item_sales(stage, months=1)).orderBy("sales_rank").collect()
    assert [(row.item_code, row.sales_rank, row.cumulative_share, row.abc_class) for row in result] == [
        ("a", 1, 0.5, "A"), ("b", 2, 0.8, "A"), ("c", 3, 0.9, "B"), ("d", 4, 1.0, "B"), ("e", 5, 1.0, "C"), ("f", 6, 1.0, "C"),
    ]


def test_items_without_sales_are_class_c(spark):
    stage = stage_of(spark, [(2020, 1, "S", code, "", "", -1, 0) for code in "ab"])
    result = assortment.range_review(assortment.item_sales(stage)).collect()
    assert {(row.item_code, row.sales_rank, row.cumulative_share, row.abc_class) for row in result} == {
        ("a", 1, 0.0, "C"), ("b", 2, 0.0, "C"),
    }
    assert assortment.range_review(assortment.item_sales(stage.limit(0))).collect() == []


def test_stock_is_never_negative(spark):
    stage = stage_of(
        spark,
        [
            (2020, 1, "S", "x", "", "", 5.1, 2), (2020, 3, "S", "x", "", "", 1, "inf"), (2020, 4, "S", "x", "", "", -1, 9.2),
            (2020, 1, "S", "y", "", "", 1, 4), (2020, 2, "S", "y", "", "", 3, 0), (2020, 1, "S", None, "", "", 3, 0),
        ],
    )
    result = assortment.store_stock(stage).orderBy("item_code", "period_date").collect()
    assert [(row.item_code, row.period_date.month, *row[2:]) for row in result] == [
        ("x", 1, 2.0, 5.1, 4.1, 1.0), ("x", 3, 0.0, 1.0, 4.1, 0.0), ("x", 4, 9.2, -1.0, 4.1, 10.2),
        ("y", 1, 4.0, 1.0, 0.0, 3.0), ("y", 2, 0.0, 3.0, 0.0, 0.0),
    ]


def test_ranges_cover_past_errors(spark):
    day = dt.date(2020, 1, 1)
    expected = spark.createDataFrame([("W", "A", day, 3.0), ("W", "B", day, 10.0)], FORECAST_SCHEMA)
    errors = [1.0, 2.0, 3.0, 4.0, 5.0]
    rows = [("W", "A", 10.0 + error, 10.0) for error in errors] + [("X", "A", 9.0, -50.0)]
    tested = spark.createDataFrame(rows, TESTED_SCHEMA)
    for coverage, own, common in ((0.8, 4.0, 5.0), (0.5, 3.0, 3.0), (1.0, 5.0, 9.0), (0.81, 5.0, 5.0)):
        found = {row.supplier_group: row for row in forecast.forecast_range(expected, tested, coverage).collect()}
        assert tuple(found["A"][4:]) == (5, own, max(0.0, 3 - own), 3 + own)
        assert tuple(found["B"][4:]) == (0, common, 10 - common, 10 + common)
