"""Profiling and data-quality reports over the landed feed and the stage table.

Quantile-based reports (capping, box plots, IQR outliers, histogram) use
``exact_quantiles``, which interpolates linearly between order statistics and
stays distributed; ``approx_measure_quantiles`` offers sketch-based values for
feeds where even that is too costly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultcast.functions.stats import equal_width_histogram, quantile_columns
from vaultcast.operators.cleaning import (
    CLEAN_SALES_SQL,
    HASH_COLUMNS,
    MEASURE_FIELDS,
    STAGE_COLUMNS,
    over_stage,
)

CAP_QUANTILE = 0.99
HISTOGRAM_BINS = 40


def measures_long(stage: DataFrame) -> DataFrame:
    """(metric, value) with one row per stage row and measure."""
    return stage.select(*MEASURE_FIELDS).unpivot([], MEASURE_FIELDS, "metric", "value")


def clipped_measures(stage: DataFrame) -> DataFrame:
    """Every stage measure capped at its own 0.99 quantile, in long form."""
    long = measures_long(stage)
    caps = quantile_columns(long, "value", {"cap": CAP_QUANTILE}, ["metric"])
    return long.join(F.broadcast(caps), "metric").select("metric", F.least("value", "cap").alias("value"))


def measure_box_stats(clipped: DataFrame) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per metric."""
    quartiles = quantile_columns(clipped, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["metric"])
    fenced = clipped.join(F.broadcast(quartiles), "metric").withColumns(
        {
            "_low": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_high": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    whiskers = fenced.groupBy("metric", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= F.col("_low"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_high"), F.col("value"))).alias("whisker_high"),
    )
    outliers = (
        clipped.join(F.broadcast(whiskers), "metric")
        .groupBy("metric")
        .agg(
            F.count_if((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))).alias(
                "outlier_count"
            )
        )
    )
    return whiskers.join(outliers, "metric").select(
        "metric", "q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count"
    )


def sales_fences(stage: DataFrame) -> DataFrame:
    quartiles = quantile_columns(stage, "rtl_sales", {"q1": 0.25, "q3": 0.75})
    return quartiles.select((F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_upper_fence"))


def iqr_outliers(stage: DataFrame) -> DataFrame:
    """Stage rows with retail sales above Q3 + 1.5 IQR (upper fence only)."""
    fence = sales_fences(stage)
    return (
        stage.crossJoin(F.broadcast(fence))
        .where(F.col("rtl_sales") > F.col("_upper_fence"))
        .select(*STAGE_COLUMNS)
    )


def negative_rows(stage: DataFrame) -> DataFrame:
    """Stage rows where any measure is below zero."""
    return stage.where(F.least(*MEASURE_FIELDS) < 0)


def sales_histogram(stage: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Retail sales capped at the 0.99 quantile, in equal-width bins."""
    cap = quantile_columns(stage, "rtl_sales", {"cap": CAP_QUANTILE})
    capped = stage.select("rtl_sales").crossJoin(F.broadcast(cap)).select(F.least("rtl_sales", "cap").alias("v"))
    return equal_width_histogram(capped, "v", bins)


def sales_by_month(stage: DataFrame) -> DataFrame:
    """Retail sales per month, ascending."""
    return stage.groupBy("period_date").agg(F.sum("rtl_sales").alias("retail_sales")).orderBy("period_date")


def sales_by_item_type(stage: DataFrame) -> DataFrame:
    """Retail sales per item type, largest first."""
    return (
        stage.groupBy("item_type")
        .agg(F.sum("rtl_sales").alias("retail_sales"))
        .orderBy(F.col("retail_sales").desc(), "item_type")
    )


def ranked_top(df: DataFrame, value: str, key: str, k: int, absolute: bool = False) -> DataFrame:
    """The ``k`` rows with the largest ``value`` (ties by ``key``), ranked 1..k.

    ``orderBy().limit()`` plans as a map-side top-k (``TakeOrderedAndProject``),
    so each task sends at most ``k`` rows; the rank is then numbered over
    those ``k`` rows only.
    """
    score = F.abs(F.col(value)) if absolute else F.col(value)
    top = df.withColumn("_score", score).orderBy(F.col("_score").desc(), F.col(key)).limit(k)
    w = Window.orderBy(F.col("_score").desc(), F.col(key))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).drop("_score")


def top_suppliers(stage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the largest total retail sales."""
    totals = stage.groupBy("supplier").agg(F.sum("rtl_sales").alias("retail_sales"))
    return ranked_top(totals, "retail_sales", "supplier", k).select("rank", "supplier", "retail_sales")


def null_counts(feed: DataFrame) -> DataFrame:
    """Null values per column of the landed feed (every delivery counted)."""
    wide = feed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in feed.columns])
    return wide.unpivot([], feed.columns, "column_name", "null_count")


def duplicate_rows(feed: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in every column."""
    total = feed.agg(F.count(F.lit(1)).alias("total_rows"))
    distinct = feed.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return total.crossJoin(distinct).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def eda_report(stage: DataFrame) -> DataFrame:
    """One-row profile of the stage table."""
    counts = stage.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.least(*MEASURE_FIELDS) < 0).alias("negative_rows"),
    )
    # Month start and hash keys follow from the other columns, so they tell no rows apart.
    distinct = stage.drop("period_date", *HASH_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    fence = sales_fences(stage)
    outliers = (
        stage.select("rtl_sales")
        .crossJoin(F.broadcast(fence))
        .agg(F.count_if(F.col("rtl_sales") > F.col("_upper_fence")).alias("outlier_rows"))
    )
    return counts.crossJoin(distinct).crossJoin(outliers).select(
        "row_count",
        F.lit(len(stage.columns)).cast("int").alias("column_count"),
        (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows"),
        "negative_rows",
        "outlier_rows",
    )


def approx_measure_quantiles(
    stage: DataFrame, probs: tuple[float, ...] = (0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Sketch quantiles of each measure; rank error at most 1 / ``accuracy``.

    ``percentile_approx`` returns an element of the data whose rank is within
    ``n / accuracy`` of the requested one; each partial sketch has a fixed
    size, so the cost does not grow with the number of distinct values.
    """
    long = measures_long(stage)
    sketch = long.groupBy("metric").agg(F.percentile_approx("value", list(probs), accuracy).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("_values").alias("value"))
    return sketch.select("metric", F.inline(pairs)).select("metric", "quantile", "value")


def metric_restatements(feed: DataFrame) -> DataFrame:
    """Source rows whose measure texts changed between deliveries."""
    latest = F.struct("fetched_at", "batch_id")
    return (
        feed.groupBy("source_row_id")
        .agg(
            F.countDistinct(F.struct(*MEASURE_FIELDS)).alias("versions"),
            F.countDistinct("batch_id").alias("deliveries"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by("rtl_sales", latest).alias("latest_rtl_sales"),
        )
        .where(F.col("versions") >= 2)
    )


# DuckDB statements of the same reports, over the stage rows or the feed.
_CAP = (
    "WITH stage AS ({stage}), long AS (SELECT 'rtl_sales' AS metric, rtl_sales AS value FROM stage"
    " UNION ALL SELECT 'rtl_transfers', rtl_transfers FROM stage UNION ALL SELECT 'whs_sales', whs_sales FROM stage),"
    " caps AS (SELECT metric, quantile_cont(value, 0.99) AS cap FROM long GROUP BY metric),"
    " clipped AS (SELECT long.metric, least(value, cap) AS value FROM long JOIN caps USING (metric))"
)


def _with_clipped(select_sql: str) -> str:
    return _CAP.format(stage=CLEAN_SALES_SQL) + " " + select_sql


CLIPPED_MEASURES_SQL = _with_clipped("SELECT metric, value FROM clipped")
MEASURE_BOX_STATS_SQL = _with_clipped(
    ", q AS (SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,"
    " quantile_cont(value, 0.75) AS q3 FROM clipped GROUP BY metric),"
    " w AS (SELECT q.metric, q1, median, q3,"
    " min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS whisker_low,"
    " max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS whisker_high"
    " FROM clipped JOIN q USING (metric) GROUP BY q.metric, q1, median, q3)"
    " SELECT w.metric, q1, median, q3, whisker_low, whisker_high,"
    " count(*) FILTER (WHERE value < whisker_low OR value > whisker_high) AS outlier_count"
    " FROM clipped JOIN w USING (metric) GROUP BY w.metric, q1, median, q3, whisker_low, whisker_high"
)
_FENCE = "(SELECT quantile_cont(rtl_sales, 0.75) + 1.5 * (quantile_cont(rtl_sales, 0.75) - quantile_cont(rtl_sales, 0.25)) FROM stage)"
IQR_OUTLIERS_SQL = over_stage(f"SELECT * FROM stage WHERE rtl_sales > {_FENCE}")
NEGATIVE_ROWS_SQL = over_stage("SELECT * FROM stage WHERE rtl_sales < 0 OR rtl_transfers < 0 OR whs_sales < 0")
SALES_HISTOGRAM_SQL = over_stage(
    ", capped AS (SELECT least(rtl_sales, (SELECT quantile_cont(rtl_sales, 0.99) FROM stage)) AS v FROM stage),"
    " b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 40 AS w FROM capped),"
    " bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 41) t(i)),"
    " counts AS (SELECT CASE WHEN hi > lo THEN least(CAST(floor((v - lo) / w) AS INTEGER) + 1, 40) ELSE 1 END AS bin,"
    " count(*) AS row_count FROM capped, b GROUP BY 1)"
    " SELECT bins.bin, CASE WHEN hi > lo THEN lo + (bins.bin - 1) * w ELSE lo END AS bin_start,"
    " CASE WHEN hi > lo THEN lo + bins.bin * w ELSE hi END AS bin_end, coalesce(row_count, 0) AS row_count"
    " FROM bins CROSS JOIN b LEFT JOIN counts USING (bin) WHERE hi > lo OR bins.bin = 1"
)
SALES_BY_MONTH_SQL = over_stage("SELECT period_date, sum(rtl_sales) AS retail_sales FROM stage GROUP BY period_date")
SALES_BY_ITEM_TYPE_SQL = over_stage("SELECT item_type, sum(rtl_sales) AS retail_sales FROM stage GROUP BY item_type")
TOP_SUPPLIERS_SQL = over_stage(
    "SELECT CAST(row_number() OVER (ORDER BY retail_sales DESC, supplier) AS INTEGER) AS rank, supplier, retail_sales"
    " FROM (SELECT supplier, sum(rtl_sales) AS retail_sales FROM stage GROUP BY supplier)"
    " QUALIFY rank <= 10"
)
EDA_REPORT_SQL = over_stage(
    "SELECT count(*) AS row_count, 17 AS column_count,"
    " count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stage)) AS duplicate_rows,"
    " count(*) FILTER (WHERE least(rtl_sales, rtl_transfers, whs_sales) < 0) AS negative_rows,"
    f" count(*) FILTER (WHERE rtl_sales > {_FENCE}) AS outlier_rows FROM stage"
)
NULL_COUNTS_SQL = (
    "UNPIVOT (SELECT "
    + ", ".join(
        f"count(*) - count({c}) AS {c}"
        for c in [
            "source_row_id", "batch_id", "fetched_at", "calendar_year", "cal_month_num", "supplier",
            "item_code", "item_description", "item_type", "rtl_sales", "rtl_transfers", "whs_sales",
        ]
    )
    + " FROM sales_feed) ON COLUMNS(*) INTO NAME column_name VALUE null_count"
)
DUPLICATE_ROWS_SQL = (
    "SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_feed)) AS distinct_rows,"
    " count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_feed)) AS duplicate_rows FROM sales_feed"
)
METRIC_RESTATEMENTS_SQL = (
    "SELECT source_row_id, count(DISTINCT (rtl_sales, rtl_transfers, whs_sales)) AS versions,"
    " count(DISTINCT batch_id) AS deliveries, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,"
    " arg_max(rtl_sales, (fetched_at, batch_id)) AS latest_rtl_sales"
    " FROM sales_feed GROUP BY source_row_id HAVING count(DISTINCT (rtl_sales, rtl_transfers, whs_sales)) >= 2"
)
