"""Parallel source over the open-data API: one input partition per month.

``spark.read.format("open_data_sales")`` lists the months the dataset holds
from ``start_year`` on, then each partition pages through one month's
records until a short page. Records are ordered by supplier, item type, item
code and row identifier, so that equal ones keep their place between requests.
Numbers sent as JSON numbers keep their text.  A failed request, an error
object or an empty listing fails the read.

Options:

``endpoint``
    Dataset resource URL (``https://<host>/resource/<id>.json``); requests use
    SoQL ``$select``, ``$where``, ``$order``, ``$limit`` and ``$offset``.
``start_year`` (default 2018), ``page_size`` (default 1000),
``timeout`` seconds (default 45).
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vaultcast.sources.feed import SOURCE_FIELDS

SOURCE_NAME = "open_data_sales"

#: Most months that one listing may return.
MONTH_LIMIT = 50_000


class MonthPartition(InputPartition):
    def __init__(self, year: int, month: int):
        super().__init__((year, month))
        self.year = year
        self.month = month


def _records(payload) -> list[dict]:
    if isinstance(payload, dict):
        error = payload.get("error")
        if error not in (None, False, "", [], {}):
            raise RuntimeError(f"API error payload: {payload}")
        return [payload]
    if isinstance(payload, list):
        return payload
    raise RuntimeError("API response is neither a JSON array nor an object")


def _row(record: dict) -> tuple:
    def text(value):
        if value is None:
            return None
        if isinstance(value, str):
            return value
        return json.dumps(value)

    return tuple(text(record.get(f)) for f in SOURCE_FIELDS)


def _parse(body: str):
    # Numbers keep the text the source sent.
    return json.loads(body, parse_float=str, parse_int=str)


class HttpTransport:
    def __init__(self, endpoint: str, timeout: float):
        self.endpoint = endpoint
        self.timeout = timeout

    def get(self, params: dict):
        url = f"{self.endpoint}?{urllib.parse.urlencode(params)}"
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            if response.status != 200:
                raise RuntimeError(f"HTTP {response.status} for {url}")
            return _parse(response.read().decode("utf-8"))

    def months(self, start_year: int) -> list[tuple[int, int]]:
        payload = self.get(
            {
                "$select": "calendar_year,cal_month_num",
                "$where": f"calendar_year >= {start_year}",
                "$group": "calendar_year,cal_month_num",
                "$order": "calendar_year,cal_month_num",
                "$limit": MONTH_LIMIT,
            }
        )
        records = _records(payload)
        if len(records) >= MONTH_LIMIT:
            raise RuntimeError(f"The source lists {MONTH_LIMIT} months or more")
        return sorted({(int(float(r["calendar_year"])), int(float(r["cal_month_num"]))) for r in records})

    def page(self, year: int, month: int, offset: int, size: int) -> list[dict]:
        payload = self.get(
            {
                "$select": ",".join(SOURCE_FIELDS),
                "$where": f"calendar_year = {year} AND cal_month_num = {month}",
                "$order": "supplier,item_type,item_code,:id",
                "$limit": size,
                "$offset": offset,
            }
        )
        return _records(payload)


class OpenDataSalesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.start_year = int(options.get("start_year", 2018))
        self.page_size = int(options.get("page_size", 1000))
        self.timeout = float(options.get("timeout", 45))
        self.endpoint = options.get("endpoint")
        if not self.endpoint:
            raise ValueError("Set the 'endpoint' option")

    def _transport(self) -> HttpTransport:
        return HttpTransport(self.endpoint, self.timeout)

    def partitions(self):
        months = self._transport().months(self.start_year)
        if not months:
            raise RuntimeError("The source lists no months")
        return [MonthPartition(y, m) for y, m in months]

    def read(self, partition: MonthPartition):
        transport = self._transport()
        offset = 0
        while True:
            page = transport.page(partition.year, partition.month, offset, self.page_size)
            for record in page:
                yield _row(record)
            if len(page) < self.page_size:
                return
            offset += self.page_size


class OpenDataSalesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return ", ".join(f"{f} string" for f in SOURCE_FIELDS)

    def reader(self, schema) -> DataSourceReader:
        return OpenDataSalesReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("open_data_sales")`` available in the session."""
    spark.dataSource.register(OpenDataSalesSource)
