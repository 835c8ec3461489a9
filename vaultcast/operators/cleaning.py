"""Cleaning landed sales rows into the typed, deduplicated stage table.

The stage table has 17 columns: the nine source fields typed, the month start,
five hash keys and two audit columns.  Cleaning keeps case, strips outer white
space, drops rows whose year or month is unusable, reads measures leniently
(anything that is not a number is 0.0) and keeps one row per distinct sale
(year, month, supplier, item code, type and the three measures), choosing the
smallest description so that the result does not depend on file order or
partitioning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultcast.functions.hashing import key_part, literal_part, stable_hash
from vaultcast.functions.numbers import (
    FINITE_DECIMAL_PATTERN,
    decimal_or_zero,
    is_decimal_text,
    whole_number,
    with_python_float_texts,
)
from vaultcast.functions.text import strip_text, text_or_fallback
from vaultcast.sources.feed import MEASURE_FIELDS, SOURCE_FIELDS

DEFAULT_RECORD_SOURCE = "county_warehouse_retail_sales"

# Fallback text for each dimension when the source sends nothing usable.
TEXT_FALLBACKS = {
    "supplier": "UNKNOWN_SUPPLIER",
    "item_code": "UNKNOWN_ITEM",
    "item_description": "UNKNOWN_DESCRIPTION",
    "item_type": "UNKNOWN_TYPE",
}

# Columns that identify one sale; the description is deliberately not part of it.
SALE_KEY = [
    "calendar_year",
    "cal_month_num",
    "supplier",
    "item_code",
    "item_type",
    "rtl_sales",
    "rtl_transfers",
    "whs_sales",
]
HASH_COLUMNS = ["period_hk", "supplier_hk", "product_hk", "sales_link_hk", "metrics_hashdiff"]
AUDIT_COLUMNS = ["load_dttm", "record_source"]
STAGE_COLUMNS = [*SOURCE_FIELDS, "period_date", *HASH_COLUMNS, *AUDIT_COLUMNS]

# Years outside this range cannot be turned into a calendar date.
YEAR_RANGE = (1, 9999)


def require_columns(rows: DataFrame, required: list[str] = SOURCE_FIELDS) -> DataFrame:
    """Fail on missing source fields (named in sorted order); keep only them."""
    missing = sorted(set(required) - set(rows.columns))
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    return rows.select(*required)


def parsed_year() -> Column:
    return whole_number("calendar_year", *YEAR_RANGE)


def parsed_month() -> Column:
    return whole_number("cal_month_num", 1, 12)


def typed_rows(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the nine source fields; unusable periods become null. Columns in ``keep`` come first, as they are."""
    return rows.select(
        *(keep or []),
        parsed_year().alias("calendar_year"),
        parsed_month().alias("cal_month_num"),
        *[text_or_fallback(name, fallback).alias(name) for name, fallback in TEXT_FALLBACKS.items()],
        *[decimal_or_zero(name).alias(name) for name in MEASURE_FIELDS],
    )


def with_period_date(stage: DataFrame) -> DataFrame:
    return stage.withColumn("period_date", F.make_date("calendar_year", "cal_month_num", F.lit(1)))


def hash_key_columns() -> dict[str, Column]:
    """The five hash columns over typed stage columns.

    Stage text is already stripped by the cleaning rule, so parts are only
    upper-cased here.
    """
    year = key_part("calendar_year", stripped=True)
    month = key_part("cal_month_num", stripped=True)
    supplier = key_part("supplier", stripped=True)
    code = key_part("item_code", stripped=True)
    description = key_part("item_description", stripped=True)
    item_type = key_part("item_type", stripped=True)
    return {
        "period_hk": stable_hash(literal_part("PERIOD"), year, month),
        "supplier_hk": stable_hash(literal_part("SUPPLIER"), supplier),
        "product_hk": stable_hash(literal_part("PRODUCT"), code, description),
        "sales_link_hk": stable_hash(literal_part("SALE"), year, month, supplier, code, item_type),
        "metrics_hashdiff": stable_hash(*[key_part(f"_{m}_text", stripped=True) for m in MEASURE_FIELDS]),
    }


def load_ts_literal(load_ts: datetime) -> Column:
    """A run's load time as a ``timestamp_ntz`` literal, independent of time zone."""
    return F.lit(load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def with_hash_keys(stage: DataFrame) -> DataFrame:
    """Add the five hash keys to typed stage rows."""
    texts = with_python_float_texts(stage, {m: f"_{m}_text" for m in MEASURE_FIELDS})
    return texts.withColumns(hash_key_columns()).drop(*[f"_{m}_text" for m in MEASURE_FIELDS])


def clean_sales(
    rows: DataFrame,
    load_ts: datetime,
    record_source: str = DEFAULT_RECORD_SOURCE,
) -> DataFrame:
    """Stage table from current source rows.

    One shuffle on the sale key deduplicates.  Hashing and dating run after the
    shuffle on the smaller, deduplicated rows.
    """
    return stage_of(typed_rows(require_columns(rows)), load_ts, record_source)


def has_period() -> Column:
    """Whether a typed row has a usable year and month."""
    return F.col("calendar_year").isNotNull() & F.col("cal_month_num").isNotNull()


def distinct_sales(typed: DataFrame) -> DataFrame:
    """One row for each sale of current source rows that ``typed_rows`` has typed already.

    Few sales repeat, so rows are dealt by sale before they are grouped. Grouping them in place first
    would sort all rows twice and hardly make them fewer.
    """
    dealt = typed.where(has_period()).repartition(*SALE_KEY)
    return dealt.groupBy(*SALE_KEY).agg(F.min("item_description").alias("item_description"))


def with_audit_columns(sales: DataFrame, load_ts: datetime, record_source: str = DEFAULT_RECORD_SOURCE) -> DataFrame:
    return sales.withColumns({"load_dttm": load_ts_literal(load_ts), "record_source": F.lit(record_source)})


def with_derived_columns(sales: DataFrame) -> DataFrame:
    """Distinct sales and their audit columns as stage rows: month start and hash keys follow from the rest."""
    return with_hash_keys(with_period_date(sales)).select(*STAGE_COLUMNS)


def stage_of(typed: DataFrame, load_ts: datetime, record_source: str = DEFAULT_RECORD_SOURCE) -> DataFrame:
    """Stage table from current source rows that ``typed_rows`` has typed already."""
    return with_derived_columns(with_audit_columns(distinct_sales(typed), load_ts, record_source))


def sales_hash_keys(stage: DataFrame) -> DataFrame:
    """The nine typed fields of stage rows with their five hash keys."""
    return stage.select(*SOURCE_FIELDS, *HASH_COLUMNS)


def rejection_reason() -> Column:
    """Why a row's period is unusable: ``year``, ``month`` or null when usable."""
    return F.when(parsed_year().isNull(), F.lit("year")).when(parsed_month().isNull(), F.lit("month"))


def rejected_rows(current: DataFrame) -> DataFrame:
    """Current rows that cleaning drops for an unusable year or month."""
    return (
        current.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("source_row_id", "batch_id", "calendar_year", "cal_month_num", "reason")
    )


def unparsable_measures(current: DataFrame) -> DataFrame:
    """Per measure: texts that are null, and non-null texts that are not numbers."""
    aggs = []
    for m in MEASURE_FIELDS:
        aggs.append(F.count_if(F.col(m).isNull()).alias(f"{m}__null"))
        aggs.append(F.count_if(F.col(m).isNotNull() & ~is_decimal_text(m)).alias(f"{m}__bad"))
    wide = current.agg(*aggs)
    stacked = ", ".join(f"'{m}', `{m}__null`, `{m}__bad`" for m in MEASURE_FIELDS)
    return wide.selectExpr(
        f"stack({len(MEASURE_FIELDS)}, {stacked}) as (column_name, null_values, unparsable_values)"
    )


def valid_period_rows(current: DataFrame, *keep: str) -> DataFrame:
    """Current rows with a usable period, as typed year, month and month start, after the columns in ``keep``."""
    return (
        current.select(*keep, parsed_year().alias("calendar_year"), parsed_month().alias("cal_month_num"))
        .where(F.col("calendar_year").isNotNull() & F.col("cal_month_num").isNotNull())
        .withColumn("period_date", F.make_date("calendar_year", "cal_month_num", F.lit(1)))
    )


def rows_by_month(current: DataFrame) -> DataFrame:
    """Current rows per month before cleaning; unusable periods are skipped.

    Rows are counted by text first, so that each spelling of a period is read once.
    """
    spellings = current.groupBy("calendar_year", "cal_month_num").agg(F.count(F.lit(1)).alias("rows"))
    return valid_period_rows(spellings, "rows").groupBy("period_date").agg(F.sum("rows").alias("raw_rows"))


def available_periods(current: DataFrame, start_year: int = 2018) -> DataFrame:
    """Distinct usable (year, month) from ``start_year`` on, ascending."""
    return (
        valid_period_rows(current.select("calendar_year", "cal_month_num").distinct())
        .where(F.col("calendar_year") >= start_year)
        .select("calendar_year", "cal_month_num")
        .distinct()
        .orderBy("calendar_year", "cal_month_num")
    )


def period_coverage(periods: DataFrame) -> DataFrame:
    """Each available month as its first day, flagged 1."""
    return periods.select(
        F.make_date("calendar_year", "cal_month_num", F.lit(1)).alias("period_date"),
        F.lit(1).cast("int").alias("available"),
    ).orderBy("period_date")


def transform_quality(current: DataFrame, stage: DataFrame) -> DataFrame:
    """Rows before and after cleaning, full raw duplicates and null-period rows."""
    period_missing = (
        F.col("calendar_year").isNull()
        | F.col("cal_month_num").isNull()
        | ~strip_text("calendar_year").rlike(FINITE_DECIMAL_PATTERN)
        | ~strip_text("cal_month_num").rlike(FINITE_DECIMAL_PATTERN)
    )
    raw = current.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(period_missing).alias("null_period_rows"),
    )
    distinct_raw = current.select(*SOURCE_FIELDS).distinct().agg(F.count(F.lit(1)).alias("distinct_raw"))
    staged = stage.agg(F.count(F.lit(1)).alias("stage_rows"))
    joined = raw.crossJoin(distinct_raw).crossJoin(staged)
    return joined.selectExpr(
        "stack(4, 'raw_rows', raw_rows, 'stage_rows', stage_rows,"
        " 'duplicate_raw_rows', raw_rows - distinct_raw, 'null_period_rows', null_period_rows)"
        " as (metric, value)"
    )


def period_capped_sample(stage: DataFrame, rows_per_period: int = 1500, start_year: int = 2018) -> DataFrame:
    """Per month, the first ``rows_per_period`` rows in supplier, type, code order.

    The ranking window partitions by month, and the ``row_number() <= n``
    filter becomes a group limit applied before and after the shuffle, so a
    month never sends more than ``n`` rows per map task.
    """
    order = ["supplier", "item_type", "item_code", "item_description", *MEASURE_FIELDS]
    w = Window.partitionBy("calendar_year", "cal_month_num").orderBy(*order)
    return (
        stage.where(F.col("calendar_year") >= start_year)
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= rows_per_period)
        .select(*SOURCE_FIELDS)
    )


# Fixed load time of reproducible report runs; a nightly refresh passes its own.
DEFAULT_LOAD_TS = datetime(2025, 7, 1, 0, 0, 0)

# DuckDB text of the stage table over a ``sales_feed`` view, with the default
# load time and record source: an independent statement of the cleaning rules
# used to check the Spark operators.
_WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_measure(name: str) -> str:
    t = _sql_strip(name)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_NUM}') OR regexp_full_match(lower({t}), '[+-]?(inf|infinity)')"
        f" THEN TRY_CAST({t} AS DOUBLE) ELSE 0.0 END"
    )


def _sql_whole(name: str, low: int, high: int) -> str:
    t = _sql_strip(name)
    d = f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"CASE WHEN {d} = floor({d}) AND {d} BETWEEN {low} AND {high} THEN CAST({d} AS INTEGER) END"


def _sql_part(expr: str) -> str:
    return f"coalesce(upper({_sql_strip(f'CAST({expr} AS VARCHAR)')}), '')"


def _sql_hash(*parts: str) -> str:
    return f"substr(sha256(concat_ws('|', {', '.join(parts)})), 1, 32)"


CURRENT_ROWS_SQL = """
SELECT * FROM sales_feed
QUALIFY row_number() OVER (PARTITION BY source_row_id ORDER BY fetched_at DESC, batch_id DESC) = 1
"""

TYPED_ROWS_SQL = f"""
SELECT
  {_sql_whole('calendar_year', *YEAR_RANGE)} AS calendar_year,
  {_sql_whole('cal_month_num', 1, 12)} AS cal_month_num,
  {", ".join(f"coalesce(nullif({_sql_strip(n)}, ''), '{fb}') AS {n}" for n, fb in TEXT_FALLBACKS.items())},
  {", ".join(f"{_sql_measure(m)} AS {m}" for m in MEASURE_FIELDS)}
FROM ({CURRENT_ROWS_SQL}) AS current_rows
"""

CLEAN_SALES_SQL = f"""
SELECT calendar_year, cal_month_num, supplier, item_code, item_description, item_type,
       rtl_sales, rtl_transfers, whs_sales,
       make_date(calendar_year, cal_month_num, 1) AS period_date,
       {_sql_hash("'PERIOD'", _sql_part('calendar_year'), _sql_part('cal_month_num'))} AS period_hk,
       {_sql_hash("'SUPPLIER'", _sql_part('supplier'))} AS supplier_hk,
       {_sql_hash("'PRODUCT'", _sql_part('item_code'), _sql_part('item_description'))} AS product_hk,
       {_sql_hash("'SALE'", _sql_part('calendar_year'), _sql_part('cal_month_num'), _sql_part('supplier'),
                  _sql_part('item_code'), _sql_part('item_type'))} AS sales_link_hk,
       {_sql_hash(*[_sql_part(m) for m in MEASURE_FIELDS])} AS metrics_hashdiff,
       TIMESTAMP '{DEFAULT_LOAD_TS:%Y-%m-%d %H:%M:%S}' AS load_dttm,
       '{DEFAULT_RECORD_SOURCE}' AS record_source
FROM (
  SELECT {", ".join(SALE_KEY)}, min(item_description) AS item_description
  FROM ({TYPED_ROWS_SQL}) AS typed
  WHERE calendar_year IS NOT NULL AND cal_month_num IS NOT NULL
  GROUP BY {", ".join(SALE_KEY)}
) AS deduped
"""


def month_sql() -> str:
    """A DuckDB expression for the month start of a landed row, null where its period is unusable."""
    return f"make_date({_sql_whole('calendar_year', *YEAR_RANGE)}, {_sql_whole('cal_month_num', 1, 12)}, 1)"


def over_stage(select_sql: str) -> str:
    """A DuckDB statement that reads the stage rows as ``stage``."""
    return f"WITH stage AS ({CLEAN_SALES_SQL}) {select_sql}"


SALES_HASH_KEYS_SQL = over_stage(f"SELECT {', '.join(SOURCE_FIELDS)}, {', '.join(HASH_COLUMNS)} FROM stage")

_CURRENT = f"({CURRENT_ROWS_SQL})"
_YEAR_SQL = _sql_whole("calendar_year", *YEAR_RANGE)
_MONTH_SQL = _sql_whole("cal_month_num", 1, 12)
REJECTED_ROWS_SQL = (
    f"SELECT source_row_id, batch_id, calendar_year, cal_month_num,"
    f" CASE WHEN {_YEAR_SQL} IS NULL THEN 'year' ELSE 'month' END AS reason"
    f" FROM {_CURRENT} AS c WHERE {_YEAR_SQL} IS NULL OR {_MONTH_SQL} IS NULL"
)
UNPARSABLE_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, count(*) FILTER (WHERE {m} IS NULL) AS null_values,"
    f" count(*) FILTER (WHERE {m} IS NOT NULL AND NOT (regexp_full_match({_sql_strip(m)}, '{_NUM}')"
    f" OR regexp_full_match(lower({_sql_strip(m)}), '[+-]?(inf|infinity)'))) AS unparsable_values FROM {_CURRENT} AS c"
    for m in MEASURE_FIELDS
)
_VALID_PERIODS = (
    f"SELECT {_YEAR_SQL} AS calendar_year, {_MONTH_SQL} AS cal_month_num FROM {_CURRENT} AS c"
    f" WHERE {_YEAR_SQL} IS NOT NULL AND {_MONTH_SQL} IS NOT NULL"
)
ROWS_BY_MONTH_SQL = (
    f"SELECT make_date(calendar_year, cal_month_num, 1) AS period_date, count(*) AS raw_rows"
    f" FROM ({_VALID_PERIODS}) GROUP BY 1"
)
AVAILABLE_PERIODS_SQL = f"SELECT DISTINCT calendar_year, cal_month_num FROM ({_VALID_PERIODS}) WHERE calendar_year >= 2018"
PERIOD_COVERAGE_SQL = (
    f"SELECT DISTINCT make_date(calendar_year, cal_month_num, 1) AS period_date, 1 AS available"
    f" FROM ({_VALID_PERIODS}) WHERE calendar_year >= 2018"
)


def _numeric_text_sql(name: str) -> str:
    return f"regexp_full_match({_sql_strip(name)}, '{_NUM}')"


TRANSFORM_QUALITY_SQL = (
    f"WITH c AS {_CURRENT}, s AS ({CLEAN_SALES_SQL})"
    " SELECT 'raw_rows' AS metric, (SELECT count(*) FROM c) AS value"
    " UNION ALL SELECT 'stage_rows', (SELECT count(*) FROM s)"
    f" UNION ALL SELECT 'duplicate_raw_rows', (SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(SOURCE_FIELDS)} FROM c))"
    " UNION ALL SELECT 'null_period_rows', (SELECT count(*) FROM c WHERE calendar_year IS NULL OR cal_month_num IS NULL"
    f" OR NOT {_numeric_text_sql('calendar_year')} OR NOT {_numeric_text_sql('cal_month_num')})"
)
PERIOD_CAPPED_SAMPLE_SQL = over_stage(
    f"SELECT {', '.join(SOURCE_FIELDS)} FROM stage WHERE calendar_year >= 2018"
    " QUALIFY row_number() OVER (PARTITION BY calendar_year, cal_month_num ORDER BY supplier, item_type, item_code,"
    " item_description, rtl_sales, rtl_transfers, whs_sales) <= 1500"
)
