"""Model fits that don't depend on each other run together."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from vaultcast.operators import forecast

SETTINGS = forecast.ForestSettings(estimators=2, max_depth=2)


@pytest.fixture
def table(spark):
    """Made-up feature rows of two series over twelve months."""
    rows = [
        (kind, "OTHER", dt.date(2020, month, 1), float(month * size), float(month * size - size))
        for month in range(1, 13)
        for kind, size in (("BEER", 1), ("WINE", 5))
    ]
    return spark.createDataFrame(
        rows, "item_type string, supplier_group string, period_date date, retail_sales double, sales_lag_1 double"
    )


@pytest.fixture
def fits_meet(monkeypatch):
    """Lets every forest fit wait until another one has started."""
    meeting, fit = threading.Barrier(2, timeout=60), forecast.fit_forecast
    monkeypatch.setattr(forecast, "fit_forecast", lambda *args: meeting.wait() is not None and fit(*args))


def test_learning_curve_fits_together(table, fits_meet):
    train, test = table.where("period_date < '2020-11-01'"), table.where("period_date >= '2020-11-01'")
    rows = forecast.learning_curve(train, test, ["sales_lag_1", "item_type"], SETTINGS).collect()
    sizes = forecast.learning_curve_sizes(20)
    assert len(sizes) % 2 == 0
    assert [(row.train_rows, row.sample) for row in rows] == [(n, side) for n in sizes for side in ("train", "test")]


def test_backtest_fits_together(table, fits_meet):
    tested = forecast.backtest_predictions(table, ["sales_lag_1"], test_months=3, folds=2, settings=SETTINGS)
    assert sorted({(row.fold, row.train_rows) for row in tested.collect()}) == [(1, 18), (2, 12)]
