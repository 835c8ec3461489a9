"""Cleaning rules, on made-up rows and against DuckDB on the landed feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from tests.oracle import assert_matches_duckdb
from vaultcast.operators import cleaning
from vaultcast.plans import queries
from vaultcast.sources.feed import SOURCE_FIELDS, SOURCE_SCHEMA

LOAD_TS = dt.datetime(2024, 1, 2, 3, 4, 5)


def raw(spark, rows):
    return spark.createDataFrame([Row(**dict(zip(SOURCE_FIELDS, r))) for r in rows], SOURCE_SCHEMA)


def test_three_rows_become_two(spark):
    df = raw(spark, [
        ("2020", "1", "Supplier A", "100", "Item A", "WINE", "10.5", "2", "5"),
        ("2020", "1", "Supplier A", "100", "Item A", "WINE", "10.5", "2", "5"),
        ("2020", "2", "", "101", "Item B", "BEER", "7", "1", "3"),
    ])
    stage = cleaning.clean_sales(df, LOAD_TS).orderBy("cal_month_num").collect()
    assert len(stage) == 2
    assert [r.supplier for r in stage] == ["Supplier A", "UNKNOWN_SUPPLIER"]
    assert stage[0].rtl_sales == 10.5 and isinstance(stage[0].rtl_sales, float)
    assert stage[0].period_hk == "3c347d3c11ce5b23ef09eca432241dd6"
    assert stage[1].period_hk == "67fccbbb380af552362eecd0168b9726"
    assert stage[1].supplier_hk == "069f6b49fdb80a2b6175ef2c9948b4c9"
    assert stage[1].product_hk == "12eb118491129c214292144303d80abc"
    assert stage[1].sales_link_hk == "ee41a6385ed30cbb188ca60464a0884f"
    assert stage[1].metrics_hashdiff == "2b28247f6261013b5a46a6067e958634"
    assert stage[0].period_date == dt.date(2020, 1, 1)
    assert stage[0].load_dttm == LOAD_TS


def test_edge_values(spark):
    df = raw(spark, [
        ("2020.0", "07", "NA", "007", "\tpadded ", None, "bad", "1d", "1,000"),
        ("x", "1", "s", "c", "d", "t", "1", "1", "1"),
        ("2020", "13", "s", "c", "d", "t", "1", "1", "1"),
        ("2020", "0", "s", "c", "d", "t", "1", "1", "1"),
        ("2020.5", "1", "s", "c", "d", "t", "1", "1", "1"),
        ("2021", " 2 ", "s", "c", "d", "t", "NaN", " 1.2e+03 ", "-inf"),
    ])
    rows = cleaning.clean_sales(df, LOAD_TS).orderBy("calendar_year").collect()
    assert len(rows) == 2
    first, second = rows
    assert (first.calendar_year, first.cal_month_num) == (2020, 7)
    assert (first.supplier, first.item_code, first.item_description, first.item_type) == ("NA", "007", "padded", "UNKNOWN_TYPE")
    assert (first.rtl_sales, first.rtl_transfers, first.whs_sales) == (0.0, 0.0, 0.0)
    assert (second.rtl_sales, second.rtl_transfers, second.whs_sales) == (0.0, 1200.0, float("-inf"))


def test_description_duplicates_keep_smallest(spark):
    rows = [("2020", "1", "S", "1", d, "WINE", "1", "1", "1") for d in ["b desc", "a desc", "c desc"]]
    for parts in (1, 3):
        df = raw(spark, rows).repartition(parts)
        out = cleaning.clean_sales(df, LOAD_TS).collect()
        assert [r.item_description for r in out] == ["a desc"]


def test_case_variants_share_a_key(spark):
    df = raw(spark, [("2020", "1", s, "1", "d", "WINE", "1", "1", "1") for s in ["Acme", "ACME"]])
    out = cleaning.clean_sales(df, LOAD_TS).collect()
    assert len(out) == 2 and len({r.supplier_hk for r in out}) == 1


def test_missing_columns_are_named_sorted(spark):
    df = raw(spark, [("2020", "1", "s", "c", "d", "t", "1", "1", "1")]).drop("whs_sales", "item_code")
    with pytest.raises(ValueError, match="item_code, whs_sales"):
        cleaning.clean_sales(df, LOAD_TS)


def test_clean_sales_matches_duckdb(spark, small_dir):
    assert_matches_duckdb(queries.clean_sales(spark, small_dir), small_dir, cleaning.CLEAN_SALES_SQL)


def test_clean_sales_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_matches_duckdb(queries.clean_sales(spark, odd), odd, cleaning.CLEAN_SALES_SQL)
