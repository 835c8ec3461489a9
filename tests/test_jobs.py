"""Publishing jobs, page extraction and the live source."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from vaultcast.plans import jobs, queries
from vaultcast.sources import live_api, storage
from vaultcast.sources.feed import SOURCE_FIELDS
from vaultcast.sources.storage import Warehouse, read_csv


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(spark, f"file://{tmp_path_factory.mktemp('published')}")


@pytest.fixture(scope="module")
def stage(spark, small_dir, warehouse):
    return warehouse.read(warehouse.write(queries.stage_rows(spark, small_dir), jobs.STAGE_TABLE))


def fetches(spark, rows):
    """Page fetches of made-up bodies."""
    return spark.createDataFrame(
        [(number, "2024-01", offset, dt.datetime(2024, 2, 1, hour), status, body) for number, offset, hour, status, body in rows],
        "page_id long, period string, page_offset long, fetched_at timestamp, http_status int, body string",
    )


def test_live_source_reads_every_page_of_a_month(monkeypatch):
    """The service's answers are made up for the test."""
    records = [{"supplier": f"S{n}", "rtl_sales": "1.50"} for n in range(5)]

    def answer(transport, query):
        if "$group" in query:
            return [{"calendar_year": "2024", "cal_month_num": "2"}, {"calendar_year": "2024", "cal_month_num": "1"}]
        assert query["$order"].endswith(":id")
        return records[query["$offset"] : query["$offset"] + query["$limit"]]

    monkeypatch.setattr(live_api.HttpTransport, "get", answer)
    reader = live_api.OpenDataSalesReader({"endpoint": "https://example.org/resource/x.json", "page_size": "2"})
    months = reader.partitions()
    assert [(month.year, month.month) for month in months] == [(2024, 1), (2024, 2)]
    rows = [dict(zip(SOURCE_FIELDS, row)) for row in reader.read(months[0])]
    assert [row["supplier"] for row in rows] == ["S0", "S1", "S2", "S3", "S4"]
    monkeypatch.setattr(live_api, "MONTH_LIMIT", 2)
    with pytest.raises(RuntimeError, match="months or more"):
        reader.partitions()
