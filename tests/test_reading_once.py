"""Cleaning reads each text and each row no more often than it needs to."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark.sql import functions as F

from vaultcast.functions.numbers import whole_number
from vaultcast.functions.text import strip_text
from vaultcast.operators import cleaning, features
from vaultcast.plans import queries
from vaultcast.sources.feed import FEED_SCHEMA
from vaultcast.sources.storage import Warehouse


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def feed(spark):
    """Made-up deliveries of six months."""
    return spark.createDataFrame(
        [
            (f"row{n}", 1 + n % 2, dt.datetime(2021, 1, 1 + n % 2), "2020" if n % 3 else "2020.0", str(1 + n % 6),
             f"supplier{n % 4}", f"item{n % 7}", "text", "WINE", str(n), str(n / 4), "1")
            for n in range(60)
        ],
        FEED_SCHEMA,
    )


def test_strip_removes_what_python_removes(spark):
    spaces = [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000 and not chr(n).strip()]
    texts = [f"{space}a{space}b{space}{space}" for space in spaces] + ["​x​", "", " \t\n", "\x1b x"]
    stripped = spark.createDataFrame([(text,) for text in texts], "text string").select("text", strip_text("text").alias("out"))
    assert all(row.out == row.text.strip() for row in stripped.collect())
    assert "regexp_replace" not in optimized(stripped)


def test_whole_numbers_are_read_once_by_filters(spark):
    texts = ["2020", "2020\n", "2020.0", "2.02e3", "2020.5", "02020", "9999999999", "-1", "+7", "2020\x85", "0x10", "1d", "", None, "٣"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    usable = rows.select("text", whole_number("text", 1, 9999).alias("year")).where("year is not null")
    assert [row.year for row in usable.collect()] == [2020, 2020, 2020, 2020, 2020, 7, 2020]
    # Once by the filter and once for the result.
    assert optimized(usable).count("try_cast(trim(") == 2


def test_months_are_read_once_for_each_spelling(spark, feed):
    rows = feed.where(F.col("batch_id") > 0)
    counted = cleaning.rows_by_month(rows)
    assert sorted(tuple(row) for row in counted.collect()) == [(dt.date(2020, month, 1), 10) for month in range(1, 7)]
    assert len([line for line in optimized(counted).splitlines() if "Aggregate" in line]) == 2


@pytest.mark.parametrize("report", ["clipped_measures", "next_month_features"])
def test_reports_clean_the_feed_once(spark, feed, tmp_path, report):
    feed.write.parquet(str(tmp_path / "sales_feed.parquet"))
    result = getattr(queries, report)(spark, str(tmp_path))
    assert not [path for path in result.inputFiles() if "sales_feed" in path]


@pytest.mark.parametrize(
    "report", ["conform_sales", "item_forecast", "build_marts", "segment_suppliers"]
)
def test_reports_write_only_what_they_read(spark, feed, tmp_path, monkeypatch, report):
    class Written(Exception):
        pass

    def written(df):
        raise Written(*df.columns)

    feed.write.parquet(str(tmp_path / "sales_feed.parquet"))
    monkeypatch.setattr(queries, "forecast_run", lambda *args: None)
    monkeypatch.setattr(queries.storage, "written", written)
    with pytest.raises(Written) as stopped:
        getattr(queries, report)(spark, str(tmp_path))
    assert {"supplier", "rtl_sales"} <= set(stopped.value.args)
    assert not {"metrics_hashdiff", "product_hk", "record_source"} & set(stopped.value.args)
