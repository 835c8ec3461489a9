"""The landed sales feed.

``sales_feed`` holds one row per source row per delivery: a fetch run
(``batch_id``) lands every row it fetched, so a source row that is delivered
again, restated or re-landed by a restarted run appears several times.  The
*current* rows are each source row's latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine fields of a source record, in source order.
SOURCE_FIELDS = [
    "calendar_year",
    "cal_month_num",
    "supplier",
    "item_code",
    "item_description",
    "item_type",
    "rtl_sales",
    "rtl_transfers",
    "whs_sales",
]
MEASURE_FIELDS = ["rtl_sales", "rtl_transfers", "whs_sales"]
DELIVERY_FIELDS = ["source_row_id", "batch_id", "fetched_at"]

SOURCE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in SOURCE_FIELDS])
FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_row_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        *SOURCE_SCHEMA.fields,
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed with its declared schema; fails, naming them, if source fields are missing."""
    path = table_path(data_dir, "sales_feed")
    present = set(spark.read.parquet(path).columns)
    missing = sorted(set(FEED_SCHEMA.names) - present)
    if missing:
        raise ValueError(f"Missing source fields: {', '.join(missing)}")
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def latest_delivery_order() -> list:
    """Order that puts a source row's latest delivery first."""
    return [F.col("fetched_at").desc(), F.col("batch_id").desc()]


def current_rows(feed: DataFrame) -> DataFrame:
    """Each source row's latest delivery: greatest ``fetched_at``, then ``batch_id``.

    Rows of one delivery of one source row are identical copies, so exactly one
    row per ``source_row_id`` is kept: the one that no later delivery precedes.
    Most rows are delivered once.  A rank would make Spark sort all rows before the
    shuffle as well, to drop the few others there, and large inputs would spill.
    """
    w = Window.partitionBy("source_row_id").orderBy(*latest_delivery_order())
    return feed.withColumn("_later", F.lag(F.lit(True)).over(w)).where(F.col("_later").isNull()).drop("_later")
