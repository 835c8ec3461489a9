"""Monthly forecasting features per item type and supplier group.

A series is one (item_type, supplier_group): the top suppliers by signed
retail sales keep their name and every other supplier is folded into
``OTHER``.  Stage rows aggregate to one row per month of a series (months
without rows are absent), then lag, rolling, change and share features look
back by rows, not by calendar months.

The fold happens with a broadcast of the top-N list (bounded by N) before the
monthly aggregation, whose partial aggregation absorbs the large ``OTHER``
group; every window afterwards runs on the aggregated series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultcast.functions.stats import safe_correlation
from vaultcast.operators.cleaning import over_stage
from vaultcast.operators.profiling import ranked_top

OTHER_GROUP = "OTHER"
SERIES = ["item_type", "supplier_group"]
PERIOD = ["period_date", "calendar_year", "cal_month_num"]
# Stage columns that the monthly series are made of.
SERIES_INPUTS = [*PERIOD, "supplier", "item_type", "item_code", "rtl_sales", "rtl_transfers", "whs_sales"]
FEATURE_COLUMNS = [
    "period_date", "calendar_year", "cal_month_num", "item_type", "supplier_group",
    "retail_sales", "retail_transfers", "warehouse_sales", "source_rows", "products_count",
    "quarter", "month_sin", "month_cos",
    "sales_lag_1", "sales_lag_2", "sales_lag_3", "sales_rolling_mean_3", "sales_rolling_std_3",
    "sales_pct_change_1", "warehouse_sales_lag_1", "retail_transfers_lag_1",
    "source_rows_lag_1", "products_count_lag_1", "warehouse_share_lag_1", "transfer_share_lag_1",
]
# Columns of the correlation chart, in chart order.
CORRELATION_COLUMNS = [
    "retail_sales", "sales_lag_1", "sales_lag_2", "sales_lag_3", "sales_rolling_mean_3",
    "sales_pct_change_1", "warehouse_share_lag_1", "transfer_share_lag_1", "products_count_lag_1",
]


def supplier_totals(stage: DataFrame) -> DataFrame:
    return stage.groupBy("supplier").agg(F.sum("rtl_sales").alias("retail_sales"))


def top_supplier_names(stage: DataFrame, top_suppliers: int = 20) -> DataFrame:
    """The top-N supplier names (at most N rows, safe to broadcast)."""
    return ranked_top(supplier_totals(stage), "retail_sales", "supplier", top_suppliers).select(
        "supplier", F.col("supplier").alias("_top")
    )


def supplier_group(stage: DataFrame, top_suppliers: int = 20) -> DataFrame:
    """Each supplier with its forecasting group (own name or ``OTHER``)."""
    top = top_supplier_names(stage, top_suppliers)
    return (
        supplier_totals(stage)
        .join(F.broadcast(top), "supplier", "left")
        .select("supplier", "retail_sales", F.coalesce("_top", F.lit(OTHER_GROUP)).alias("supplier_group"))
    )


def monthly_series(stage: DataFrame, top_suppliers: int = 20) -> DataFrame:
    """Monthly totals, rows and distinct items per item type and supplier group."""
    top = top_supplier_names(stage, top_suppliers)
    grouped = stage.join(F.broadcast(top), "supplier", "left").withColumn(
        "supplier_group", F.coalesce("_top", F.lit(OTHER_GROUP))
    )
    return grouped.groupBy(*PERIOD, *SERIES).agg(
        F.sum("rtl_sales").alias("retail_sales"),
        F.sum("rtl_transfers").alias("retail_transfers"),
        F.sum("whs_sales").alias("warehouse_sales"),
        F.count(F.lit(1)).alias("source_rows"),
        F.countDistinct("item_code").alias("products_count"),
    )


def calendar_columns(month: F.Column) -> dict:
    angle = 2 * math.pi * month / 12
    return {
        "quarter": (F.floor((month - 1) / 3) + 1).cast("int"),
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
    }


def channel_share(part: F.Column, sales: F.Column, warehouse: F.Column, transfers: F.Column) -> F.Column:
    return part / (1 + F.abs(sales) + F.abs(warehouse) + F.abs(transfers))


def pct_change(lag1: F.Column, lag2: F.Column) -> F.Column:
    return F.when(lag2 == 0, F.lit(0.0)).otherwise(lag1 / lag2 - 1)


def feature_table(series: DataFrame) -> DataFrame:
    """Calendar, lag, rolling, change and share features; first three rows of a series dropped."""
    w = Window.partitionBy(*SERIES).orderBy("period_date")
    previous3 = w.rowsBetween(-3, -1)
    lagged = series.withColumns(
        {
            **calendar_columns(F.col("cal_month_num")),
            "sales_lag_1": F.lag("retail_sales", 1).over(w),
            "sales_lag_2": F.lag("retail_sales", 2).over(w),
            "sales_lag_3": F.lag("retail_sales", 3).over(w),
            "sales_rolling_mean_3": F.avg("retail_sales").over(previous3),
            "sales_rolling_std_3": F.stddev_samp("retail_sales").over(previous3),
            "warehouse_sales_lag_1": F.lag("warehouse_sales", 1).over(w),
            "retail_transfers_lag_1": F.lag("retail_transfers", 1).over(w),
            "source_rows_lag_1": F.lag("source_rows", 1).over(w),
            "products_count_lag_1": F.lag("products_count", 1).over(w),
        }
    ).where(F.col("sales_lag_3").isNotNull())
    sales, whs, trf = F.col("sales_lag_1"), F.col("warehouse_sales_lag_1"), F.col("retail_transfers_lag_1")
    return lagged.withColumns(
        {
            "sales_pct_change_1": pct_change(F.col("sales_lag_1"), F.col("sales_lag_2")),
            "sales_rolling_std_3": F.coalesce("sales_rolling_std_3", F.lit(0.0)),
            "warehouse_share_lag_1": channel_share(whs, sales, whs, trf),
            "transfer_share_lag_1": channel_share(trf, sales, whs, trf),
        }
    ).select(*FEATURE_COLUMNS)


def next_month_features(features: DataFrame) -> DataFrame:
    """One row per series with three or more feature rows, for the month after its last."""
    w = Window.partitionBy(*SERIES).orderBy(F.col("period_date").desc())
    last3 = features.withColumn("_back", F.row_number().over(w)).where(F.col("_back") <= 3)

    def at(back: int, name: str) -> F.Column:
        return F.max(F.when(F.col("_back") == back, F.col(name)))

    picked = last3.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_rows"),
        at(1, "period_date").alias("_last"),
        at(1, "retail_sales").alias("sales_lag_1"),
        at(2, "retail_sales").alias("sales_lag_2"),
        at(3, "retail_sales").alias("sales_lag_3"),
        at(1, "warehouse_sales").alias("warehouse_sales_lag_1"),
        at(1, "retail_transfers").alias("retail_transfers_lag_1"),
        at(1, "source_rows").alias("source_rows"),
        at(1, "products_count").alias("products_count"),
    ).where(F.col("_rows") >= 3)
    lags = [F.col("sales_lag_1"), F.col("sales_lag_2"), F.col("sales_lag_3")]
    mean = (lags[0] + lags[1] + lags[2]) / 3
    var = ((lags[0] - mean) ** 2 + (lags[1] - mean) ** 2 + (lags[2] - mean) ** 2) / 2
    sales, whs, trf = lags[0], F.col("warehouse_sales_lag_1"), F.col("retail_transfers_lag_1")
    nxt = picked.withColumn("period_date", F.add_months("_last", 1)).withColumns(
        {"calendar_year": F.year("period_date"), "cal_month_num": F.month("period_date")}
    )
    return nxt.withColumns(
        {
            **calendar_columns(F.col("cal_month_num")),
            "retail_sales": F.lit(None).cast("double"),
            "retail_transfers": F.lit(None).cast("double"),
            "warehouse_sales": F.lit(None).cast("double"),
            "source_rows_lag_1": F.col("source_rows"),
            "products_count_lag_1": F.col("products_count"),
            "sales_rolling_mean_3": mean,
            "sales_rolling_std_3": F.sqrt(var),
            "sales_pct_change_1": pct_change(lags[0], lags[1]),
            "warehouse_share_lag_1": channel_share(whs, sales, whs, trf),
            "transfer_share_lag_1": channel_share(trf, sales, whs, trf),
        }
    ).select(*FEATURE_COLUMNS)


def feature_rows_by_type(features: DataFrame) -> DataFrame:
    """Feature rows per item type, largest first."""
    return (
        features.groupBy("item_type")
        .agg(F.count(F.lit(1)).alias("feature_rows"))
        .orderBy(F.col("feature_rows").desc(), "item_type")
    )


def feature_correlation(features: DataFrame) -> DataFrame:
    """Pearson matrix of the chart columns present, in long form (0 when undefined)."""
    present = [c for c in CORRELATION_COLUMNS if c in features.columns]
    pairs = [(x, y) for x in present for y in present]
    wide = features.agg(
        *[safe_correlation(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"{x}__{y}") for x, y in pairs]
    )
    stacked = ", ".join(f"'{x}', '{y}', `{x}__{y}`" for x, y in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stacked}) as (feature_x, feature_y, correlation)")


# DuckDB statements of the same tables over the stage rows.
def _series_sql(top_suppliers: int = 20) -> str:
    return (
        f", totals AS (SELECT supplier, sum(rtl_sales) AS retail_sales FROM stage GROUP BY supplier),"
        f" top AS (SELECT supplier FROM totals ORDER BY retail_sales DESC, supplier LIMIT {top_suppliers}),"
        " grouped AS (SELECT stage.*, coalesce(top.supplier, 'OTHER') AS supplier_group"
        " FROM stage LEFT JOIN top USING (supplier)),"
        " series AS (SELECT period_date, calendar_year, cal_month_num, item_type, supplier_group,"
        " sum(rtl_sales) AS retail_sales, sum(rtl_transfers) AS retail_transfers, sum(whs_sales) AS warehouse_sales,"
        " count(sales_link_hk) AS source_rows, count(DISTINCT item_code) AS products_count FROM grouped"
        " GROUP BY period_date, calendar_year, cal_month_num, item_type, supplier_group)"
    )


_FEATURES_SQL = (
    ", lagged AS (SELECT *, CAST(floor((cal_month_num - 1) / 3) + 1 AS INTEGER) AS quarter,"
    " sin(2 * pi() * cal_month_num / 12) AS month_sin, cos(2 * pi() * cal_month_num / 12) AS month_cos,"
    " lag(retail_sales, 1) OVER w AS sales_lag_1, lag(retail_sales, 2) OVER w AS sales_lag_2,"
    " lag(retail_sales, 3) OVER w AS sales_lag_3,"
    " avg(retail_sales) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS sales_rolling_mean_3,"
    " stddev_samp(retail_sales) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS sales_rolling_std_3,"
    " lag(warehouse_sales, 1) OVER w AS warehouse_sales_lag_1, lag(retail_transfers, 1) OVER w AS retail_transfers_lag_1,"
    " lag(source_rows, 1) OVER w AS source_rows_lag_1, lag(products_count, 1) OVER w AS products_count_lag_1"
    " FROM series WINDOW w AS (PARTITION BY item_type, supplier_group ORDER BY period_date)),"
    " features AS (SELECT period_date, calendar_year, cal_month_num, item_type, supplier_group, retail_sales,"
    " retail_transfers, warehouse_sales, source_rows, products_count, quarter, month_sin, month_cos,"
    " sales_lag_1, sales_lag_2, sales_lag_3, sales_rolling_mean_3, coalesce(sales_rolling_std_3, 0) AS sales_rolling_std_3,"
    " CASE WHEN sales_lag_2 = 0 THEN 0.0 ELSE sales_lag_1 / sales_lag_2 - 1 END AS sales_pct_change_1,"
    " warehouse_sales_lag_1, retail_transfers_lag_1, source_rows_lag_1, products_count_lag_1,"
    " warehouse_sales_lag_1 / (1 + abs(sales_lag_1) + abs(warehouse_sales_lag_1) + abs(retail_transfers_lag_1)) AS warehouse_share_lag_1,"
    " retail_transfers_lag_1 / (1 + abs(sales_lag_1) + abs(warehouse_sales_lag_1) + abs(retail_transfers_lag_1)) AS transfer_share_lag_1"
    " FROM lagged WHERE sales_lag_3 IS NOT NULL)"
)


def over_features(select_sql: str) -> str:
    """A DuckDB statement reading the feature table as ``features``."""
    return over_stage(_series_sql() + _FEATURES_SQL + " " + select_sql)


SUPPLIER_GROUP_SQL = over_stage(
    ", totals AS (SELECT supplier, sum(rtl_sales) AS retail_sales FROM stage GROUP BY supplier),"
    " top AS (SELECT supplier FROM totals ORDER BY retail_sales DESC, supplier LIMIT 20)"
    " SELECT totals.supplier, retail_sales, CASE WHEN top.supplier IS NULL THEN 'OTHER' ELSE totals.supplier END"
    " AS supplier_group FROM totals LEFT JOIN top USING (supplier)"
)
MONTHLY_SERIES_SQL = over_stage(_series_sql() + " SELECT * FROM series")
BUILD_FEATURE_TABLE_SQL = over_features("SELECT * FROM features")
FEATURE_ROWS_BY_TYPE_SQL = over_features("SELECT item_type, count(*) AS feature_rows FROM features GROUP BY item_type")
NEXT_MONTH_FEATURES_SQL = over_features(
    ", last3 AS (SELECT *, row_number() OVER (PARTITION BY item_type, supplier_group ORDER BY period_date DESC) AS back"
    " FROM features QUALIFY back <= 3),"
    " picked AS (SELECT item_type, supplier_group, count(*) AS n, max(period_date) FILTER (WHERE back = 1) AS last,"
    " max(retail_sales) FILTER (WHERE back = 1) AS l1, max(retail_sales) FILTER (WHERE back = 2) AS l2,"
    " max(retail_sales) FILTER (WHERE back = 3) AS l3, max(warehouse_sales) FILTER (WHERE back = 1) AS w1,"
    " max(retail_transfers) FILTER (WHERE back = 1) AS t1, max(source_rows) FILTER (WHERE back = 1) AS sr,"
    " max(products_count) FILTER (WHERE back = 1) AS pc FROM last3 GROUP BY item_type, supplier_group HAVING count(*) >= 3),"
    " nxt AS (SELECT *, CAST(last + INTERVAL 1 MONTH AS DATE) AS period_date FROM picked)"
    " SELECT period_date, CAST(year(period_date) AS INTEGER) AS calendar_year, CAST(month(period_date) AS INTEGER) AS cal_month_num,"
    " item_type, supplier_group, CAST(NULL AS DOUBLE) AS retail_sales, CAST(NULL AS DOUBLE) AS retail_transfers,"
    " CAST(NULL AS DOUBLE) AS warehouse_sales, sr AS source_rows, pc AS products_count,"
    " CAST(floor((month(period_date) - 1) / 3) + 1 AS INTEGER) AS quarter, sin(2 * pi() * month(period_date) / 12) AS month_sin,"
    " cos(2 * pi() * month(period_date) / 12) AS month_cos, l1 AS sales_lag_1, l2 AS sales_lag_2, l3 AS sales_lag_3,"
    " (l1 + l2 + l3) / 3 AS sales_rolling_mean_3,"
    " sqrt(((l1 - (l1 + l2 + l3) / 3) ^ 2 + (l2 - (l1 + l2 + l3) / 3) ^ 2 + (l3 - (l1 + l2 + l3) / 3) ^ 2) / 2) AS sales_rolling_std_3,"
    " CASE WHEN l2 = 0 THEN 0.0 ELSE l1 / l2 - 1 END AS sales_pct_change_1, w1 AS warehouse_sales_lag_1,"
    " t1 AS retail_transfers_lag_1, sr AS source_rows_lag_1, pc AS products_count_lag_1,"
    " w1 / (1 + abs(l1) + abs(w1) + abs(t1)) AS warehouse_share_lag_1, t1 / (1 + abs(l1) + abs(w1) + abs(t1)) AS transfer_share_lag_1"
    " FROM nxt"
)


def _corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xs, ys = f"CASE WHEN {both} THEN {x} END", f"CASE WHEN {both} THEN {y} END"
    return (
        f"coalesce(CASE WHEN count({xs}) >= 2 AND stddev_samp({xs}) > 0 AND stddev_samp({ys}) > 0"
        f" THEN covar_samp({xs}, {ys}) / (stddev_samp({xs}) * stddev_samp({ys})) END, 0.0)"
    )


FEATURE_CORRELATION_SQL = over_features(
    " UNION ALL ".join(
        f"SELECT '{x}' AS feature_x, '{y}' AS feature_y, {_corr_sql(x, y)} AS correlation FROM features"
        for x in CORRELATION_COLUMNS
        for y in CORRELATION_COLUMNS
    )
)
