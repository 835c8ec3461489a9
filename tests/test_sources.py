"""Published tables, the landed feed and raw API pages."""

from __future__ import annotations

import datetime as dt

import pytest
from vaultcast.sources.feed import SOURCE_FIELDS, read_feed
from vaultcast.sources.storage import Warehouse


def test_open_result_survives_the_next_write(spark, tmp_path):
    warehouse = Warehouse(spark, f"file://{tmp_path}")
    first = warehouse.read(warehouse.write(spark.range(3), "mart.kept"))
    other = Warehouse(spark, f"file://{tmp_path}")
    other.write(spark.range(5), "mart.kept")
    assert first.count() == 3
    assert Warehouse(spark, f"file://{tmp_path}").read("mart.kept").count() == 5
    assert not other.exists("mart.never_written")


def test_missing_source_field_stops_the_load(spark, tmp_path):
    fields = [field for field in SOURCE_FIELDS if field != "supplier"]
    rows = spark.createDataFrame([("1", 1, dt.datetime(2024, 1, 1), *fields)], ["source_row_id", "batch_id", "fetched_at", *fields])
    rows.write.parquet(f"{tmp_path}/sales_feed.parquet")
    with pytest.raises(ValueError, match="supplier"):
        read_feed(spark, str(tmp_path))
