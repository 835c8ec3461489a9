"""Lag features, next-month rows, feature screening and clustering on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultcast.operators import features, forecast


def history(spark):
    """Seven months of one cider supplier, made up for the tests."""
    retail = [40.0, 50.0, 20.0, 80.0, 60.0, 30.0, 45.0]
    rows = [
        (dt.date(2023, m, 1), 2023, m, "ORCHARD CO", "CIDER", f"C{m}", f"sale {m}", sold, 10.0, 50.0 - m)
        for m, sold in enumerate(retail, start=3)
    ]
    return spark.createDataFrame(
        rows,
        "period_date date, calendar_year int, cal_month_num int, supplier string, item_type string,"
        " item_code string, sales_link_hk string, rtl_sales double, rtl_transfers double, whs_sales double",
    )


def test_lag_features(spark):
    table = features.feature_table(features.monthly_series(history(spark), top_suppliers=3)).orderBy("period_date")
    rows = table.collect()
    assert [row.period_date.month for row in rows] == [6, 7, 8, 9]
    first = rows[0]
    assert (first.sales_lag_1, first.sales_lag_2, first.sales_lag_3) == (20.0, 50.0, 40.0)
    assert first.sales_rolling_mean_3 == pytest.approx(110 / 3)
    assert first.sales_rolling_std_3 == pytest.approx((700 / 3) ** 0.5)
    assert first.sales_pct_change_1 == pytest.approx(-0.6)
    assert first.warehouse_share_lag_1 == pytest.approx(45 / 76)
    assert first.transfer_share_lag_1 == pytest.approx(10 / 76)


def test_next_month_row(spark):
    table = features.feature_table(features.monthly_series(history(spark), top_suppliers=3))
    (row,) = features.next_month_features(table).collect()
    assert row.cal_month_num == 10 and row.sales_lag_1 == 45.0
    assert row.sales_rolling_mean_3 == pytest.approx(45.0)
    assert row.sales_pct_change_1 == pytest.approx(0.5)
    assert row.retail_sales is None


def test_feature_screening(spark):
    """Each column breaks one rule, or none."""
    rows = [(dt.date(2024, 2, 1), 7.5, 1.5, f"key {n}", f"town {n}", None if n < 6 else 2.0, 3.0 * n, "north") for n in range(9)]
    df = spark.createDataFrame(
        rows,
        "period_date date, retail_sales double, retail_transfers double, series_hk string, town string,"
        " sparse double, shelf_metres double, region string",
    )
    removed = {row.feature: row.reason for row in forecast.removed_features(df, 0.4, 3).collect()}
    assert "shelf_metres" not in removed
    assert removed["period_date"] == "date" and removed["series_hk"] == "technical"
    assert removed["retail_sales"] == removed["retail_transfers"] == "leakage"
    assert removed["town"] == "high_cardinality" and "sparse" in removed


def test_temporal_split_three_periods(spark):
    df = spark.createDataFrame(
        [("KEGS", "OTHER", dt.date(2022, m, 1)) for m in (4, 5, 6)], "item_type string, supplier_group string, period_date date"
    )
    labels = {r.period_date.month: r.sample for r in forecast.temporal_split(df, test_months=4).collect()}
    assert labels == {4: "train", 5: "test", 6: "test"}
    with pytest.raises(ValueError):
        forecast.temporal_split(df.where("month(period_date) = 4"), test_months=4)


def test_null_prediction_is_an_error(spark):
    pairs = spark.createDataFrame(
        [("BEER", "OTHER", dt.date(2024, 1, 1), 4.0, None, "test")],
        "item_type string, supplier_group string, period_date date, actual double, predicted double, sample string",
    )
    with pytest.raises(Exception, match="Null prediction"):
        forecast.residuals(pairs).collect()
