"""Reports as functions of ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables as Parquet
(``sales_feed.parquet``, ``feed_pages.parquet``, ``source_columns.parquet``).
Each function reads what it needs, runs the operators with their default
parameters and returns a lazy DataFrame.  Stage rows are rebuilt from the
feed by every report, so each report stands alone; the jobs in
``vaultcast.plans.jobs`` clean once and reuse the written stage table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from vaultcast.plans import jobs
from vaultcast.operators import assortment, cleaning, features, forecast, profiling
from vaultcast.sources import storage
from vaultcast.sources.feed import MEASURE_FIELDS, SOURCE_FIELDS, current_rows, read_feed, read_table, table_path

#: What marts and supplier segments read of the stage table.
SALES_COLUMNS = [*cleaning.SALE_KEY, "period_date"]


def landed_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(read_feed(spark, data_dir))


def stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage table over the folder's feed, with the default load time."""
    return cleaning.clean_sales(
        landed_current_rows(spark, data_dir), cleaning.DEFAULT_LOAD_TS, cleaning.DEFAULT_RECORD_SOURCE
    )


def written_stage(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The stage table written once, for jobs that read it several times.

    With ``columns`` only those are worked out and written, which saves most jobs the long hash keys.
    """
    return storage.written(stage_rows(spark, data_dir).select(*(columns or "*")))


# Cleaning and extraction checks ---------------------------------------------


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stage table (and its quarantine) to the warehouse; return it."""
    return jobs.clean_job(storage.Warehouse(spark), landed_current_rows(spark, data_dir), cleaning.DEFAULT_LOAD_TS)


def sales_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sales_hash_keys(stage_rows(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of unusable rows and return it."""
    warehouse = storage.Warehouse(spark)
    rejected = cleaning.rejected_rows(landed_current_rows(spark, data_dir))
    return warehouse.read(warehouse.write(rejected, jobs.QUARANTINE_TABLE))


def unparsable_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.unparsable_measures(landed_current_rows(spark, data_dir))


def transform_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    current = landed_current_rows(spark, data_dir)
    return cleaning.transform_quality(current, cleaning.clean_sales(current, cleaning.DEFAULT_LOAD_TS))


def rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rows_by_month(landed_current_rows(spark, data_dir))


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.available_periods(landed_current_rows(spark, data_dir))


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.period_coverage(available_periods(spark, data_dir))


def period_capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.period_capped_sample(stage_rows(spark, data_dir))


# Items over time ----------------------------------------------------------------


def conform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with one spelling for each supplier, item and type."""
    return assortment.conform_sales(written_stage(spark, data_dir, *SOURCE_FIELDS))


def explain_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's change in retail sales from year to year, by items added, dropped and kept."""
    return assortment.explain_sales_change(storage.written(conform_sales(spark, data_dir)))


def range_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items classed A, B or C by their part in the last year's retail sales."""
    return assortment.range_review(storage.written(assortment.item_sales(written_stage(spark, data_dir))))


def store_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of every item in the stores, month by month."""
    return assortment.store_stock(stage_rows(spark, data_dir))


# Data Vault -------------------------------------------------------------------


# Marts ------------------------------------------------------------------------


# Profiling --------------------------------------------------------------------


def clipped_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.clipped_measures(storage.written(stage_rows(spark, data_dir).select(*MEASURE_FIELDS)))


def measure_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.measure_box_stats(profiling.clipped_measures(written_stage(spark, data_dir)))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.iqr_outliers(written_stage(spark, data_dir))


def negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.negative_rows(stage_rows(spark, data_dir))


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sales_histogram(stage_rows(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sales_by_month(stage_rows(spark, data_dir))


def sales_by_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sales_by_item_type(stage_rows(spark, data_dir))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_suppliers(stage_rows(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(read_feed(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_rows(read_feed(spark, data_dir))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage profile; chart side outputs are exported below the warehouse."""
    return jobs.eda_report(storage.Warehouse(spark), written_stage(spark, data_dir), read_feed(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_measure_quantiles(stage_rows(spark, data_dir))


def metric_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.metric_restatements(read_feed(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["sales_feed", "feed_pages", "source_columns"]
    return storage.table_counts({name: read_table(spark, data_dir, name) for name in names})


# Forecasting features ---------------------------------------------------------


def supplier_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.supplier_group(stage_rows(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.monthly_series(stage_rows(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """The feature table over the folder's feed (default parameters)."""
    # The series read the stage rows twice: for the largest suppliers, then for the sums.
    stage = storage.written(stage_rows(spark, data_dir).select(*features.SERIES_INPUTS))
    table = features.feature_table(features.monthly_series(stage))
    return storage.cut_lineage(table) if reuse else table


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table (and its chart side outputs); return it."""
    return jobs.build_feature_table(storage.Warehouse(spark), stage_rows(spark, data_dir))


def next_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.next_month_features(feature_rows(spark, data_dir))


def feature_rows_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_rows_by_type(feature_rows(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_correlation(feature_rows(spark, data_dir))


# Forecast and feature ranking -------------------------------------------------


@dataclass
class ForecastRun:
    """Everything the forecast reports share: features, split and the fitted forest."""

    features: DataFrame
    removed: DataFrame
    columns: list[str]
    split: DataFrame
    train: DataFrame
    test: DataFrame
    fitted: forecast.FittedForecast | None = None
    curve: DataFrame | None = None


_RUNS: dict = {}


def _input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Name, time and length of every file of the feed, which tell one version from another."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "sales_feed"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    stamp = []
    while files.hasNext():
        entry = files.next()
        stamp.append((str(entry.getPath()), entry.getModificationTime(), entry.getLen()))
    return (id(spark), data_dir, *sorted(stamp))


def forecast_run(spark: SparkSession, data_dir: str, fit: bool = True) -> ForecastRun:
    """The shared forecast inputs of a data folder, fitted once per input version."""
    key = _input_stamp(spark, data_dir)
    run = _RUNS.get(key)
    if run is None:
        table = feature_rows(spark, data_dir, reuse=True)
        removed = storage.cut_lineage(forecast.removed_features(table))
        columns = forecast.model_columns(table, removed)
        split = storage.cut_lineage(forecast.temporal_split(table))
        train = split.where("sample = 'train'").drop("sample")
        test = split.where("sample = 'test'").drop("sample")
        run = ForecastRun(table, removed, columns, split, train, test)
        _RUNS.clear()
        _RUNS[key] = run
    if fit and run.fitted is None:
        run.fitted = forecast.fit_forecast(run.train, run.columns)
    return run


def removed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_run(spark, data_dir, fit=False).removed


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.split_labels(forecast_run(spark, data_dir, fit=False).split)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = forecast_run(spark, data_dir)
    return forecast.forest_predictions(run.fitted, run.features, run.split)


def _stand_in_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    run = forecast_run(spark, data_dir, fit=False)
    return forecast.stand_in_predictions(run.features, run.split)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.regression_metrics(_stand_in_pairs(spark, data_dir))


def generalization_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.generalization_metrics(_stand_in_pairs(spark, data_dir))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.residuals(_stand_in_pairs(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.residual_histogram(residuals(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    run = forecast_run(spark, data_dir, fit=False)
    if run.curve is None:
        run.curve = storage.cut_lineage(forecast.learning_curve(run.train, run.test, run.columns))
    return run.curve


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all series, publish the forecast table and return it."""
    run = forecast_run(spark, data_dir)
    warehouse = storage.Warehouse(spark)
    rows = forecast.forecast_next_month(run.fitted, features.next_month_features(run.features))
    return warehouse.read(warehouse.write(rows, "ml.sales_forecast"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the forecast over the last year of months, each forecast from earlier ones only."""
    run = forecast_run(spark, data_dir, fit=False)
    return forecast.forecast_backtest(forecast.backtest_predictions(run.features, run.columns))


def forecast_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's forecast with a range as wide as its errors in past months."""
    run = forecast_run(spark, data_dir)
    tested = storage.written(forecast.backtest_predictions(run.features, run.columns))
    expected = forecast.forecast_next_month(run.fitted, features.next_month_features(run.features))
    return forecast.forecast_range(expected, tested)


def item_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's forecast for every item."""
    run = forecast_run(spark, data_dir)
    stage = written_stage(spark, data_dir, *features.SERIES_INPUTS)
    expected = forecast.forecast_next_month(run.fitted, features.next_month_features(run.features))
    return forecast.item_forecast(expected, stage, features.monthly_series(stage), features.supplier_group(stage))


def forecast_by_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    run = forecast_run(spark, data_dir, fit=False)
    return forecast.forecast_by_item_type(forecast.stand_in_forecast(features.next_month_features(run.features)))


def _numeric_model_columns(run: ForecastRun) -> list[str]:
    schema = run.features.schema
    return [c for c in run.columns if forecast.is_numeric(schema[c].dataType)]


def _encoding(run: ForecastRun) -> forecast.Encoding:
    if run.fitted is not None:
        return run.fitted.encoding
    return forecast.describe_encoding(run.train, run.columns)


# Supplier segmentation --------------------------------------------------------


# Extraction -------------------------------------------------------------------


def extract_sales_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw extract of the latest page fetches; return it."""
    return jobs.extract_pages_job(storage.Warehouse(spark), read_table(spark, data_dir, "feed_pages"))


def pages_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the recorded page fetches by way of a CSV extract."""
    pages_df = read_table(spark, data_dir, "feed_pages")
    return jobs.pages_to_stage(storage.Warehouse(spark), pages_df, cleaning.DEFAULT_LOAD_TS)


# Publishing jobs --------------------------------------------------------------


def load_data_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_data_vault(
        storage.Warehouse(spark), stage_rows(spark, data_dir), read_table(spark, data_dir, "source_columns")
    )


def vault_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of the vault beside the stage rows it was loaded from."""
    return jobs.reconcile_vault(
        storage.Warehouse(spark), stage_rows(spark, data_dir), read_table(spark, data_dir, "source_columns")
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.build_marts(storage.Warehouse(spark), written_stage(spark, data_dir, *SALES_COLUMNS))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    run = forecast_run(spark, data_dir)
    pairs = forecast.forest_predictions(run.fitted, run.features, run.split)
    metrics = jobs.metrics_row(pairs)
    path = f"{jobs.model_root(storage.Warehouse(spark))}_roundtrip"
    return jobs.model_roundtrip(spark, run.fitted, metrics, features.next_month_features(run.features), path)


def segment_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.segment_suppliers(storage.Warehouse(spark), written_stage(spark, data_dir, *SALES_COLUMNS))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh with the fixed report load time."""
    return jobs.nightly_refresh(spark, data_dir, load_ts=cleaning.DEFAULT_LOAD_TS)


def validate_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all tables from the folder, then validate what this run published."""
    return nightly_refresh(spark, data_dir)


# Deliveries one after another --------------------------------------------------


def _new_store_root(spark: SparkSession, job: str) -> str:
    """A new folder for a table that a report builds up from nothing."""
    return f"{storage.checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
