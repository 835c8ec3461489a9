"""Forecast metrics, feature scores and supplier segments, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from vaultcast.operators import forecast


@pytest.fixture(scope="module")
def pairs(spark):
    values = [("train", 1.0, 1.0), ("train", 2.0, 2.0), ("train", 3.0, 4.0), ("train", 6.0, 4.0), ("test", 1.0, 1.0), ("test", 3.0, 2.0)]
    rows = [("BEER", "OTHER", dt.date(2024, n + 1, 1), *value) for n, value in enumerate(values)]
    return spark.createDataFrame(
        rows, "item_type string, supplier_group string, period_date date, sample string, actual double, predicted double"
    )


def test_regression_metrics(pairs):
    row = forecast.regression_metrics(pairs.where("sample = 'train'")).first()
    assert (row.rows, row.mae) == (4, 0.75)
    assert row.rmse == pytest.approx(math.sqrt(5 / 4)) and row.r2 == pytest.approx(1 - 5 / 14)


def test_generalization_metrics(pairs):
    row = forecast.generalization_metrics(pairs).first()
    assert (row.train_rows, row.test_rows, row.test_mae) == (4, 2, 0.5)
    assert row.r2_gap == pytest.approx(1 - 5 / 14 - 0.5) and row.acceptable
    assert not forecast.generalization_metrics(pairs, max_gap=0.1).first().acceptable


def test_residuals(pairs):
    rows = forecast.residuals(pairs).orderBy("period_date").collect()
    assert [(row.residual, row.axis_min, row.axis_max) for row in rows] == [(0.0, 1.0, 3.0), (1.0, 1.0, 3.0)]
    bins = forecast.residual_histogram(forecast.residuals(pairs), 4).orderBy("bin").collect()
    assert [row[-1] for row in bins] == [1, 0, 0, 1]


def test_learning_curve_sizes():
    assert forecast.learning_curve_sizes(100) == [35, 48, 61, 74, 87, 100]
    assert forecast.learning_curve_sizes(9) == [8, 9]


def test_forecast_by_item_type(spark):
    rows = spark.createDataFrame([("WINE", 2.0), ("BEER", 7.0), ("WINE", 4.0)], "item_type string, forecast_retail_sales double")
    assert [tuple(row) for row in forecast.forecast_by_item_type(rows).collect()] == [("BEER", 7.0), ("WINE", 6.0)]


@pytest.fixture(scope="module")
def train(spark):
    rows = [(0.0, 10.0, 5.0, "a", 1.0), (1.0, 20.0, 5.0, "a", 2.0), (0.0, None, 5.0, "b", 3.0), (1.0, 60.0, 5.0, None, 6.0)]
    return spark.createDataFrame(rows, "flag double, exact double, flat double, kind string, retail_sales double")


def test_encoding_fills_from_training_rows(train):
    encoding = forecast.describe_encoding(train, ["exact", "kind"])
    assert encoding.fill_values == {"exact": 20.0, "kind": "a"}
    assert encoding.encoded_names == ["exact", "kind_a", "kind_b"]
    assert [encoding.base_of(name) for name in encoding.encoded_names] == ["exact", "kind", "kind"]


@pytest.fixture(scope="module")
def stage(spark):
    may = dt.date(2024, 5, 1)
    rows = [("A", "WINE", "1", 10.0, 1.0, 3.0, may), ("A", "BEER", "2", -4.0, 1.0, 3.0, may), ("B", "WINE", "1", 100.0, 0.0, 0.0, may)]
    return spark.createDataFrame(
        rows,
        "supplier string, item_type string, item_code string, rtl_sales double, rtl_transfers double, whs_sales double, period_date date",
    )
