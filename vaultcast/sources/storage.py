"""Published tables and file exports.

Tables live in the Spark catalog under four databases (``raw``, ``dv``,
``mart``, ``ml``).  Every write goes to a new folder below the table's location,
and the table is then pointed at it.  Runs that overlap don't disturb each
other, and a result that was opened before stays readable.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMESPACES = ("raw", "dv", "mart", "ml")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of published tables: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts: the session's checkpoint directory.

    Read from ``spark.checkpoint.dir`` (or the context's setting).  When neither
    is set, a folder below the warehouse root is used and registered, so the
    location is as shared as the warehouse itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    fallback = f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable with the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialised in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read again, column by column as needed."""
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """Catalog tables below ``root``, each with one folder for every version."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._written: dict[str, str] = {}

    def location(self, qualified: str) -> str:
        namespace, name = qualified.split(".")
        return f"{self.root}/{namespace}.db/{name}"

    def prepare(self, namespaces=NAMESPACES) -> None:
        for namespace in namespaces:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/{namespace}.db'")

    def write(self, df: DataFrame, qualified: str, partition_by: list[str] | None = None) -> str:
        """Replace a table with ``df``; return its name."""
        namespace = qualified.split(".")[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{self.root}/{namespace}.db'")
        path = f"{self.location(qualified)}/version-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path, partitionBy=partition_by)
        self._written[qualified] = path
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{path}'")
        return qualified

    def _latest(self, qualified: str) -> str | None:
        """The last complete version: what this object wrote, or else the newest folder."""
        if qualified in self._written:
            return self._written[qualified]
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.location(qualified))
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        versions = sorted((str(entry.getPath()) for entry in files.listStatus(folder)), reverse=True)
        return next((version for version in versions if _path_exists(self.spark, f"{version}/_SUCCESS")), None)

    def read(self, qualified: str) -> DataFrame:
        path = self._latest(qualified)
        if path is None:
            raise ValueError(f"Published table {qualified} is missing")
        return self.spark.read.parquet(path)

    def exists(self, qualified: str) -> bool:
        return self._latest(qualified) is not None

    def count_rows(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) of written tables, counted from storage."""
        return table_counts({name: self.read(name) for name in names})


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as one union of single-row counts."""
    if not tables:
        raise ValueError("No tables to count")
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def export_csv(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """Write one headed CSV file in the given order, replacing earlier output.

    The rows are sorted with a distributed range sort; ``coalesce(1)`` then
    concatenates the sorted partitions in order into a single file.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    (
        ordered.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write a new folder of headed CSV files, one for each partition, that keep every text as it is.

    All values are quoted, so white space, quotes, line breaks and texts like ``NA`` survive.
    Null becomes an empty text.
    """
    df.write.csv(
        path, header=True, quoteAll=True, escape='"', emptyValue="", nullValue="", lineSep="\n",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headed CSV files with a declared schema (no type inference). Quoted values may hold line breaks."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_rows(df: DataFrame, path: str) -> str:
    """Write a small result (metrics, metadata) as one JSON-lines file."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_json_document(spark: SparkSession, path: str, payload: dict) -> str:
    """Write a driver-side document (model metadata) through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(json.dumps(payload, sort_keys=True, default=str).encode("utf-8")))
    finally:
        stream.close()
    return path


def publish_document(spark: SparkSession, folder: str, number: int, payload: dict) -> None:
    """Add a document to ``folder`` under a number. It appears whole or not at all."""
    target = f"{folder}/{number:020}.json"
    unfinished = write_json_document(spark, f"{folder}/.{uuid.uuid4().hex}", payload)
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = as_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(as_path(unfinished), as_path(target)):
        raise FileExistsError(f"{target} was written by another job")


def newest_document(spark: SparkSession, folder: str) -> dict | None:
    """The document with the highest number in ``folder``, if any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    names = sorted(entry.getPath().getName() for entry in files.listStatus(path))
    finished = [name for name in names if not name.startswith(".")]
    return read_json_document(spark, f"{folder}/{finished[-1]}") if finished else None


def read_json_document(spark: SparkSession, path: str) -> dict:
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    return json.loads(text)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    return _path_exists(spark, path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.exists(found) and files.getFileStatus(found).isDirectory())


__all__ = [
    "Warehouse",
    "checkpoint_root",
    "cut_lineage",
    "export_csv",
    "path_exists",
    "read_csv",
    "table_counts",
    "warehouse_root",
    "write_json_document",
    "write_json_rows",
]
