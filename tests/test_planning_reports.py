"""Backtest, item forecast, segment movement and vault reconciliation on made-up sales."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vaultcast.operators import cleaning, features, forecast
from vaultcast.sources.feed import SOURCE_SCHEMA


@pytest.fixture(scope="module")
def stage(spark):
    """Two complete years and part of a third. Supplier B is away in the second one."""
    rows = []
    for month in range(30):
        year, number = 2020 + month // 12, month % 12 + 1
        for code in range(6):
            for supplier, size in (("A", 50), ("a", 3), ("B", 20), ("C", 1)):
                if supplier == "B" and year == 2021 or code == 5 and month < 27:
                    continue
                sales = -4.0 if code == 3 else size * (code + 1) + month % 5
                kind = "WINE" if code % 2 else "BEER"
                rows.append((str(year), str(number), supplier, f"0{code}", f"item {code}", kind, str(sales), "1", str(size * code)))
    records = spark.createDataFrame(rows, SOURCE_SCHEMA)
    return cleaning.clean_sales(records, dt.datetime(2024, 1, 1)).cache()


@pytest.mark.parametrize(
    "months, expected", [(12, [[8, 9, 10, 11], [4, 5, 6, 7]]), (3, []), (5, [[1, 2, 3, 4]]), (4, []), (16, [[12, 13, 14, 15], [8, 9, 10, 11], [4, 5, 6, 7]])]
)
def test_folds_have_earlier_months(months, expected):
    assert forecast.backtest_folds(range(months), 4, 3) == expected


def test_backtest_fits_on_earlier_months_only(stage):
    table = features.feature_table(features.monthly_series(stage)).cache()
    columns = ["sales_lag_1", "item_type", "month_sin"]
    settings = forecast.ForestSettings(estimators=3, max_depth=3)
    result = forecast.forecast_backtest(
        forecast.backtest_predictions(table, columns, test_months=2, folds=2, settings=settings)
    ).collect()
    rows = table.collect()
    periods = sorted({row.period_date for row in rows})
    assert [row.period_date for row in result] == periods[-4:] and [row.fold for row in result] == [2, 2, 1, 1]
    for row in result:
        first = periods[-2] if row.fold == 1 else periods[-4]
        month = [r for r in rows if r.period_date == row.period_date]
        assert (row.train_rows, row.test_rows) == (sum(r.period_date < first for r in rows), len(month))
        assert row.rmse >= row.mae >= 0
        assert math.isclose(row.naive_mae, sum(abs(r.retail_sales - r.sales_lag_1) for r in month) / len(month), abs_tol=1e-9)
    # A forest fitted on the months before the last block gives the same errors.
    fitted = forecast.fit_forecast(table.where(F.col("period_date") < F.lit(periods[-2])), columns, settings)
    last = forecast.predictions(fitted, table.where(F.col("period_date") == F.lit(periods[-1])), ["retail_sales"])
    assert math.isclose(last.agg(F.avg(F.abs(F.col("retail_sales") - F.col("predicted")))).first()[0], result[-1].mae)
    with pytest.raises(ValueError, match="months before"):
        forecast.backtest_predictions(table, columns, test_months=40)


def test_item_forecasts_add_up(stage):
    series, groups = features.monthly_series(stage, 2), features.supplier_group(stage, 2)
    expected = forecast.stand_in_forecast(features.next_month_features(features.feature_table(series)))
    result = forecast.item_forecast(expected, stage, series, groups).collect()
    group_of = {row.supplier: row.supplier_group for row in groups.collect()}
    months, weights = defaultdict(set), defaultdict(float)
    sales = stage.collect()
    for row in sales:
        months[row.item_type, group_of[row.supplier]].add(row.period_date)
    for row in sales:
        key = row.item_type, group_of[row.supplier]
        if row.period_date in sorted(months[key])[-3:]:
            weights[(*key, row.item_code)] += row.rtl_sales
    assert {(row.item_type, row.supplier_group, row.item_code) for row in result} == set(weights)
    parts = defaultdict(list)
    for row in result:
        parts[row.item_type, row.supplier_group].append(row)
    for target in expected.collect():
        rows = parts.pop((target.item_type, target.supplier_group))
        total = sum(max(0, weights[(r.item_type, r.supplier_group, r.item_code)]) for r in rows)
        for row in rows:
            assert math.isclose(row.share, max(0, weights[(row.item_type, row.supplier_group, row.item_code)]) / total)
        assert math.isclose(sum(row.forecast_retail_sales for row in rows), target.forecast_retail_sales)
        assert {row.period_date for row in rows} == {target.period_date}
    assert not parts


def test_items_without_sales_share_alike(stage):
    only = stage.where("item_code = '03' or item_code = '01'").withColumn("rtl_sales", F.lit(-1.0))
    series, groups = features.monthly_series(only), features.supplier_group(only)
    expected = forecast.stand_in_forecast(features.next_month_features(features.feature_table(series)))
    assert {row.share for row in forecast.item_forecast(expected, only, series, groups).collect()} == {0.5}
