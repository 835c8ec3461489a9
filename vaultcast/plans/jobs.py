"""Jobs that publish tables: vault load, marts, profiling, forecast, segments.

Each job takes the DataFrames it works on and a ``Warehouse``; it replaces
its tables and returns a small DataFrame describing what it wrote.  The
stage table is written once by ``load_data_vault`` and every later step reads
it back, so the cleaning plan runs once per refresh.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultcast.functions.concurrent import side_by_side
from vaultcast.operators import cleaning, features, forecast, marts, profiling, ranking, segments, vault
from vaultcast.sources import pages, storage
from vaultcast.sources.feed import SOURCE_SCHEMA, current_rows, read_feed, read_table
from vaultcast.sources.storage import Warehouse, cut_lineage, export_csv, write_json_document

STAGE_TABLE = "raw.sales_raw"
METADATA_TABLE = "raw.source_columns"
EXTRACT_TABLE = "raw.sales_extract"
QUARANTINE_TABLE = "raw.sales_rejected"
FEATURE_TABLE = "ml.feature_table"
VALIDATED_TABLES = {
    "raw.sales_raw": "stage rows",
    "mart.dm_item_type_sales": "item type mart",
    "ml.sales_forecast": "next-month forecast",
    "ml.supplier_cluster_profiles": "segment profiles",
    "ml.supplier_cluster_members": "segment members",
}


def export_root(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/exports"


def model_root(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/ml.db/_models/sales_forest"


def extract_pages_job(warehouse: Warehouse, pages_df: DataFrame, start_year: int = 2018) -> DataFrame:
    """Write the raw extract (fails, writing nothing, on a bad counted fetch)."""
    extract = pages.extract_sales_pages(pages_df, start_year)
    warehouse.write(extract, EXTRACT_TABLE)
    root = export_root(warehouse)
    written = warehouse.read(EXTRACT_TABLE)
    periods = cleaning.available_periods(written, start_year)
    export_csv(cleaning.period_coverage(periods), f"{root}/period_coverage", ["period_date"])
    export_csv(cleaning.rows_by_month(written), f"{root}/rows_by_month", ["period_date"])
    return written


def pages_to_stage(
    warehouse: Warehouse,
    pages_df: DataFrame,
    load_ts: datetime,
    record_source: str = cleaning.DEFAULT_RECORD_SOURCE,
    start_year: int = 2018,
) -> DataFrame:
    """Clean fetched pages by way of the raw CSV extract, which is kept for others to read.

    The extract has no delivery times, so every record counts and repeated ones end as one row.
    """
    root = f"{export_root(warehouse)}/{uuid.uuid4().hex}"
    extract = storage.write_csv(pages.extract_sales_pages(pages_df, start_year), f"{root}/sales_extract")
    records = storage.read_csv(warehouse.spark, extract, SOURCE_SCHEMA)
    warehouse.write(cleaning.clean_sales(records, load_ts, record_source), STAGE_TABLE)
    stage = warehouse.read(STAGE_TABLE)
    storage.write_csv(stage, f"{root}/sales_stage")
    return stage


def reconcile_vault(warehouse: Warehouse, stage: DataFrame, source_columns: DataFrame) -> DataFrame:
    """Load the vault from the stage rows and set both side by side, month by month."""
    load_data_vault(warehouse, stage, source_columns)
    tables = {name: warehouse.read(f"dv.{name}") for name in vault.VAULT_COLUMNS}
    return vault.vault_reconciliation(warehouse.read(STAGE_TABLE), tables)


def clean_job(
    warehouse: Warehouse, current: DataFrame, load_ts: datetime, record_source: str = cleaning.DEFAULT_RECORD_SOURCE
) -> DataFrame:
    """Write the stage table and, beside it, the quarantine of unusable periods.

    Also exports the transform-quality chart data; returns the written stage. All three read the
    current rows, so these are picked from the deliveries once.
    """
    cleaning.require_columns(current)
    current = storage.written(current)
    warehouse.write(cleaning.clean_sales(current, load_ts, record_source), STAGE_TABLE)
    warehouse.write(cleaning.rejected_rows(current), QUARANTINE_TABLE)
    written = warehouse.read(STAGE_TABLE)
    export_csv(cleaning.transform_quality(current, written), f"{export_root(warehouse)}/transform_quality")
    return written


def load_data_vault(
    warehouse: Warehouse, stage: DataFrame, source_columns: DataFrame, stage_written: bool = False
) -> DataFrame:
    """Write the stage table, column metadata and six vault tables; count seven of them.

    ``stage_written=True`` means ``stage`` is already the published stage table
    (read back from it), which is then not rewritten.
    """
    if not stage_written:
        warehouse.write(stage, STAGE_TABLE)
    warehouse.write(pages.extract_column_metadata(source_columns), METADATA_TABLE)
    written_stage = warehouse.read(STAGE_TABLE)
    names = [STAGE_TABLE]
    for name, table in vault.vault_tables(written_stage).items():
        names.append(warehouse.write(table, f"dv.{name}"))
    return warehouse.count_rows(names)


def build_marts(warehouse: Warehouse, stage: DataFrame) -> DataFrame:
    """Rebuild the four marts, export each as one sorted CSV, count their rows."""
    names = []
    for name, build in marts.MARTS.items():
        qualified = warehouse.write(build(stage), f"mart.{name}")
        export_csv(warehouse.read(qualified), f"{export_root(warehouse)}/{name}", marts.mart_order(name))
        names.append(qualified)
    return warehouse.count_rows(names)


def eda_report(warehouse: Warehouse, stage: DataFrame, feed: DataFrame) -> DataFrame:
    """Profile the stage rows; side outputs go to the export folder."""
    root = f"{export_root(warehouse)}/eda"
    export_csv(profiling.null_counts(feed), f"{root}/null_counts", ["column_name"])
    export_csv(profiling.sales_histogram(stage), f"{root}/sales_histogram", ["bin"])
    export_csv(profiling.sales_by_month(stage), f"{root}/sales_by_month", ["period_date"])
    export_csv(
        profiling.sales_by_item_type(stage), f"{root}/sales_by_item_type", [F.col("retail_sales").desc(), "item_type"]
    )
    export_csv(profiling.top_suppliers(stage), f"{root}/top_suppliers", ["rank"])
    return profiling.eda_report(stage)


def build_feature_table(warehouse: Warehouse, stage: DataFrame, top_suppliers: int = 20) -> DataFrame:
    """Write the feature table; export the rows-by-type and correlation charts."""
    table = features.feature_table(features.monthly_series(stage, top_suppliers))
    warehouse.write(table, FEATURE_TABLE)
    written = warehouse.read(FEATURE_TABLE)
    root = export_root(warehouse)
    export_csv(features.feature_rows_by_type(written), f"{root}/feature_rows_by_type")
    export_csv(features.feature_correlation(written), f"{root}/feature_correlation", ["feature_x", "feature_y"])
    return written


def save_forecast_model(
    spark: SparkSession, fitted: forecast.FittedForecast, metrics: dict, path: str
) -> str:
    """Save the pipeline with its ordered input columns and metrics, overwriting."""
    fitted.model.write().overwrite().save(f"{path}/pipeline")
    encoding = fitted.encoding
    write_json_document(
        spark,
        f"{path}/metadata.json",
        {
            "columns": encoding.columns,
            "numeric": encoding.numeric,
            "categorical": encoding.categorical,
            "encoded_names": encoding.encoded_names,
            "fill_values": encoding.fill_values,
            "metrics": metrics,
        },
    )
    return path


def load_forecast_model(spark: SparkSession, path: str) -> tuple[forecast.FittedForecast, dict]:
    meta = storage.read_json_document(spark, f"{path}/metadata.json")
    encoding = forecast.Encoding(
        meta["columns"], meta["numeric"], meta["categorical"], meta["fill_values"], meta["encoded_names"]
    )
    return forecast.FittedForecast(PipelineModel.load(f"{path}/pipeline"), encoding), meta["metrics"]


def metrics_row(pairs: DataFrame) -> dict:
    gen = forecast.generalization_metrics(pairs).first().asDict()
    return {
        "mae": gen["test_mae"], "rmse": gen["test_rmse"], "r2": gen["test_r2"],
        "test_mae": gen["test_mae"], "test_rmse": gen["test_rmse"], "test_r2": gen["test_r2"],
        "train_mae": gen["train_mae"], "train_rmse": gen["train_rmse"], "train_r2": gen["train_r2"],
        "r2_gap": gen["r2_gap"], "train_rows": gen["train_rows"], "test_rows": gen["test_rows"],
        "model_type": "RandomForestRegressor",
    }


METRICS_SCHEMA = (
    "mae double, rmse double, r2 double, test_mae double, test_rmse double, test_r2 double,"
    " train_mae double, train_rmse double, train_r2 double, r2_gap double, train_rows bigint,"
    " test_rows bigint, model_type string"
)


def train_forecast(
    warehouse: Warehouse,
    feature_table: DataFrame,
    test_months: int = 4,
    settings: forecast.ForestSettings = forecast.ForestSettings(),
    max_missing_share: float = 0.4,
    max_category_cardinality: int = 40,
    fitted: forecast.FittedForecast | None = None,
    curve: DataFrame | None = None,
) -> DataFrame:
    """Select, split, fit, score, rank, forecast and publish; return the metrics row."""
    spark = feature_table.sparkSession
    removed = cut_lineage(forecast.removed_features(feature_table, max_missing_share, max_category_cardinality))
    columns = forecast.model_columns(feature_table, removed)
    split = cut_lineage(forecast.temporal_split(feature_table, test_months))
    train = split.where("sample = 'train'").drop("sample")
    test = split.where("sample = 'test'").drop("sample")
    fitted, learning = side_by_side(
        spark,
        [
            lambda: fitted or forecast.fit_forecast(train, columns, settings),
            lambda: forecast.learning_curve(train, test, columns, settings) if curve is None else curve,
        ],
    )
    pairs = cut_lineage(forecast.forest_predictions(fitted, feature_table, split))
    metrics = metrics_row(pairs)
    metrics_df = spark.createDataFrame([tuple(metrics[k] for k in metrics)], METRICS_SCHEMA)
    root = export_root(warehouse)
    save_forecast_model(spark, fitted, metrics, model_root(warehouse))
    storage.write_json_rows(metrics_df, f"{root}/model_metrics_json")
    warehouse.write(metrics_df, "ml.model_metrics")
    next_rows = features.next_month_features(feature_table)
    forecast_rows = forecast.forecast_next_month(fitted, next_rows)
    warehouse.write(forecast_rows, "ml.sales_forecast")
    scores = cut_lineage(
        _six_scores(train, test, fitted, [c for c in columns if forecast.is_numeric(feature_table.schema[c].dataType)])
    )
    warehouse.write(ranking.feature_ranking(scores, columns), "ml.feature_ranking")
    residual_rows = forecast.residuals(pairs)
    export_csv(residual_rows, f"{root}/residuals", forecast.KEYS)
    export_csv(learning, f"{root}/learning_curve", ["train_rows", "sample"])
    export_csv(
        forecast.forecast_by_item_type(warehouse.read("ml.sales_forecast")),
        f"{root}/forecast_by_item_type",
        [F.col("forecast_retail_sales").desc(), "item_type"],
    )
    return warehouse.read("ml.model_metrics")


def _six_scores(train, test, fitted, numeric) -> DataFrame:
    parts = [
        ranking.pearson_scores(train, numeric),
        ranking.spearman_scores(train, numeric),
        ranking.mutual_info_scores(train, fitted.encoding).select("feature", "method", "score"),
        ranking.f_regression_scores(train, fitted.encoding).select("feature", "method", "score"),
        ranking.forest_importance(fitted).select("feature", "method", "score"),
        ranking.permutation_scores(fitted, test),
    ]
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    return scores


def model_roundtrip(
    spark: SparkSession, fitted: forecast.FittedForecast, metrics: dict, next_rows: DataFrame, path: str
) -> DataFrame:
    """Save, reload and compare: forecasts before and after the round trip."""
    save_forecast_model(spark, fitted, metrics, path)
    loaded, loaded_metrics = load_forecast_model(spark, path)
    if loaded.encoding.columns != fitted.encoding.columns:
        raise AssertionError("Reloaded column list differs from the saved one")
    if loaded_metrics != metrics:
        raise AssertionError("Reloaded metrics differ from the saved ones")
    rows = cut_lineage(next_rows)
    before = forecast.forecast_next_month(fitted, rows).select(
        "item_type", "supplier_group", F.col("forecast_retail_sales").alias("forecast_before")
    )
    after = forecast.forecast_next_month(loaded, rows).select(
        "item_type", "supplier_group", F.col("forecast_retail_sales").alias("forecast_after")
    )
    return before.join(after, ["item_type", "supplier_group"])


def segment_suppliers(
    warehouse: Warehouse, stage: DataFrame, cluster_count: int = 4, top_item_types: int = 6, random_state: int = 42
) -> DataFrame:
    """Cluster suppliers, publish profiles and members, export leaders and scatter."""
    supplier_rows = cut_lineage(segments.supplier_features(stage))
    suppliers = supplier_rows.count()
    if suppliers == 0:
        raise ValueError("No suppliers to segment")
    inputs = segments.segmentation_inputs(supplier_rows, segments.item_type_shares(stage, top_item_types))
    z = cut_lineage(segments.standardize_features(inputs))
    clusters = cut_lineage(segments.supplier_clusters(z, supplier_rows, cluster_count, random_state))
    profiles = segments.cluster_profiles(supplier_rows.join(clusters, "supplier"))
    warehouse.write(profiles, "ml.supplier_cluster_profiles")
    labels = segments.segment_labels(warehouse.read("ml.supplier_cluster_profiles"))
    warehouse.write(segments.cluster_members(supplier_rows, clusters, labels), "ml.supplier_cluster_members")
    members = warehouse.read("ml.supplier_cluster_members")
    root = export_root(warehouse)
    export_csv(segments.segment_leaders(members), f"{root}/segment_leaders", ["rank"])
    export_csv(segments.cluster_scatter(members), f"{root}/cluster_scatter", ["supplier"])
    profile_rows = warehouse.read("ml.supplier_cluster_profiles").count()
    k = max(1, min(cluster_count, suppliers))
    return stage.sparkSession.createDataFrame(
        [(k, suppliers, profile_rows)], "cluster_count int, supplier_count bigint, profile_rows bigint"
    )


def validate_outputs(warehouse: Warehouse) -> DataFrame:
    """Fail unless every key published table exists and has rows; report counts."""
    for name in VALIDATED_TABLES:
        if not warehouse.exists(name):
            raise RuntimeError(f"Published table {name} is missing")
    counts = warehouse.count_rows(list(VALIDATED_TABLES)).collect()
    for row in counts:
        if row.row_count == 0:
            raise RuntimeError(f"Published table {row.table_name} is empty")
    return warehouse.spark.createDataFrame(
        [(r.table_name, r.row_count, True) for r in counts], "table_name string, row_count bigint, ok boolean"
    )


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    load_ts: datetime | None = None,
    record_source: str = cleaning.DEFAULT_RECORD_SOURCE,
) -> DataFrame:
    """Run the whole refresh in dependency order; return the validation rows.

    One load time is taken for the run and shared by every step; an exception
    in any step stops the run before later steps start.
    """
    warehouse = warehouse or Warehouse(spark)
    warehouse.prepare()
    load_ts = load_ts or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    extract_pages_job(warehouse, read_table(spark, data_dir, "feed_pages"))
    warehouse.write(pages.extract_column_metadata(read_table(spark, data_dir, "source_columns")), METADATA_TABLE)
    feed = read_feed(spark, data_dir)
    current = current_rows(feed)
    stage = clean_job(warehouse, current, load_ts, record_source)
    load_data_vault(warehouse, stage, read_table(spark, data_dir, "source_columns"), stage_written=True).collect()
    stage = warehouse.read(STAGE_TABLE)
    build_marts(warehouse, stage).collect()
    export_csv(eda_report(warehouse, stage, feed), f"{export_root(warehouse)}/eda/summary")
    table = build_feature_table(warehouse, stage)
    segment_suppliers(warehouse, stage).collect()
    train_forecast(warehouse, table).collect()
    return validate_outputs(warehouse)
