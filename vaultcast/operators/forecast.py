"""Next-month sales forecast: feature screening, temporal split, forest, metrics.

The model is a Spark ML ``PipelineModel``: a ``SQLTransformer`` fills numeric
nulls with exact training medians and text nulls with the training mode,
``StringIndexer`` + ``OneHotEncoder`` give one indicator per training
category (an unseen category encodes as all zeros), ``VectorAssembler``
builds the feature vector and a ``RandomForestRegressor`` predicts retail
sales.  Every fill value lives inside the saved model, so a reloaded model
predicts exactly as the fitted one.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultcast.functions.concurrent import side_by_side
from vaultcast.functions.stats import equal_width_histogram, quantile_columns

TARGET = "retail_sales"
KEYS = ["item_type", "supplier_group", "period_date"]
LEAKAGE = [
    "retail_sales", "rtl_sales", "retail_sales_current", "retail_transfers",
    "warehouse_sales", "source_rows", "products_count",
]
RAW_TEXT = ["item_description", "item_code", "supplier"]
TECHNICAL_FRAGMENTS = ["_hk", "hash", "hashdiff", "record_source", "load_dttm"]
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


@dataclass
class ForestSettings:
    """Forest parameters; ``max_bins`` is Spark's split-candidate count."""

    estimators: int = 120
    max_depth: int = 9
    min_leaf: int = 3
    random_state: int = 42
    max_bins: int = 32
    partitions: int = 2
    max_memory_mb: int = 128


@dataclass
class Encoding:
    """How model columns become model inputs, learned from training rows.

    ``fill_values`` holds the training median of each numeric column and the
    training mode of each text column; ``encoded_names`` lists the model
    inputs in vector order: numeric columns, then ``<column>_<category>`` for
    every training category of each text column, alphabetically.
    """

    columns: list[str]
    numeric: list[str]
    categorical: list[str]
    fill_values: dict = field(default_factory=dict)
    encoded_names: list[str] = field(default_factory=list)

    def base_of(self, encoded: str) -> str:
        if encoded in self.numeric:
            return encoded
        for c in self.categorical:
            if encoded.startswith(f"{c}_"):
                return c
        return encoded


@dataclass
class FittedForecast:
    """A fitted model pipeline with the encoding it was built on."""

    model: PipelineModel
    encoding: Encoding

    @property
    def columns(self) -> list[str]:
        return self.encoding.columns


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES) or isinstance(dtype, T.BooleanType)


def removed_features(features: DataFrame, max_missing_share: float = 0.4, max_category_cardinality: int = 40) -> DataFrame:
    """(feature, reason) for each excluded column; the first matching rule wins.

    Name rules run on the schema; the data rules need one aggregation of null
    counts and exact distinct counts over the columns still in question.
    """
    spark = features.sparkSession
    reasons: dict[str, str] = {}
    pending = []
    for f in features.schema.fields:
        lowered = f.name.lower()
        if f.name == "period_date":
            reasons[f.name] = "date"
        elif f.name in LEAKAGE:
            reasons[f.name] = "leakage"
        elif f.name in RAW_TEXT:
            reasons[f.name] = "raw_text"
        elif any(fragment in lowered for fragment in TECHNICAL_FRAGMENTS):
            reasons[f.name] = "technical"
        else:
            pending.append(f)
    if pending:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in pending:
            aggs.append(F.count(F.col(f.name)).alias(f"{f.name}__filled"))
            aggs.append(F.countDistinct(F.col(f.name)).alias(f"{f.name}__distinct"))
        stats = features.agg(*aggs).first()
        rows = stats["_rows"]
        for f in pending:
            missing_share = (rows - stats[f"{f.name}__filled"]) / rows if rows else 0.0
            distinct = stats[f"{f.name}__distinct"]
            if missing_share > max_missing_share:
                reasons[f.name] = "missing"
            elif distinct <= 1:
                reasons[f.name] = "constant"
            elif isinstance(f.dataType, T.StringType) and distinct > max_category_cardinality:
                reasons[f.name] = "high_cardinality"
    ordered = [(name, reasons[name]) for name in features.columns if name in reasons]
    return spark.createDataFrame(ordered, "feature string, reason string")


def model_columns(features: DataFrame, removed: DataFrame) -> list[str]:
    """Columns kept for training, in table order (a bounded list)."""
    gone = {r.feature for r in removed.collect()}
    return [c for c in features.columns if c not in gone]


def keyed_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_pos``: the 0-based row position in ``order`` without a global window.

    Rows are numbered within each value of the first order column and shifted
    by the row counts of the smaller values (one row per value, broadcast).
    """
    lead, rest = order[0], order[1:]
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy(lead).orderBy(*rest)) - 1)
    sizes = df.groupBy(lead).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.sum("_size").over(Window.orderBy(lead)) - F.col("_size"))
    return (
        local.join(F.broadcast(offsets.select(lead, "_offset")), lead)
        .withColumn("_pos", F.col("_offset") + F.col("_local"))
        .drop("_offset", "_local")
    )


def temporal_split(features: DataFrame, test_months: int = 4) -> DataFrame:
    """Label each feature row ``train`` or ``test`` by its month.

    The last ``test_months`` distinct months are test.  The distinct months
    (one per calendar month, a bounded list) are collected to pick the
    boundary.  If a side would be empty, the first 80 % of rows in key order
    are train instead.
    """
    periods = [r.period_date for r in features.select("period_date").distinct().orderBy("period_date").collect()]
    n = len(periods)
    if n <= 1:
        raise ValueError("Temporal split needs at least two distinct periods")
    boundary = periods[n - test_months] if n > test_months else periods[max(1, n // 2)]
    labelled = features.withColumn(
        "sample", F.when(F.col("period_date") < F.lit(boundary), F.lit("train")).otherwise(F.lit("test"))
    )
    sides = {r.sample: r["count"] for r in labelled.groupBy("sample").count().collect()}
    if sides.get("train", 0) and sides.get("test", 0):
        return labelled
    total = sum(sides.values())
    cut = int(total * 0.8)
    positioned = keyed_positions(features, KEYS)
    return positioned.withColumn(
        "sample", F.when(F.col("_pos") < cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_pos")


def split_labels(split: DataFrame) -> DataFrame:
    return split.select(*KEYS, "sample")


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(value))


def fill_values(train: DataFrame, numeric: list[str], categorical: list[str]) -> dict:
    """Training medians (exact, middle two averaged) and modes (ties: smallest)."""
    values: dict = {}
    if numeric:
        long = train.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
            [], numeric, "feature", "value"
        )
        medians = quantile_columns(long, "value", {"median": 0.5}, ["feature"]).collect()
        values.update({r.feature: r.median for r in medians})
    if categorical:
        modes = train.agg(*[F.mode(c, deterministic=True).alias(c) for c in categorical]).first()
        values.update({c: modes[c] for c in categorical})
    return values


def imputer_statement(numeric: list[str], categorical: list[str], fills: dict) -> str:
    def numeric_fill(c: str) -> str:
        value = fills.get(c)
        return _sql_literal(0.0 if value is None else value)

    parts = [f"coalesce(CAST(`{c}` AS DOUBLE), {numeric_fill(c)}) AS `{c}__in`" for c in numeric]
    parts += [f"coalesce(`{c}`, {_sql_literal(fills.get(c))}) AS `{c}__in`" for c in categorical]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def describe_encoding(train: DataFrame, columns: list[str]) -> Encoding:
    """Learn fill values and training categories (bounded by the cardinality limit)."""
    schema = train.schema
    numeric = [c for c in columns if is_numeric(schema[c].dataType)]
    categorical = [c for c in columns if isinstance(schema[c].dataType, T.StringType)]
    fills = fill_values(train, numeric, categorical)
    encoded = list(numeric)
    for c in categorical:
        filled = F.coalesce(F.col(c), F.lit(fills.get(c)))
        levels = sorted(r[0] for r in train.select(filled).distinct().collect() if r[0] is not None)
        encoded += [f"{c}_{level}" for level in levels]
    return Encoding(list(columns), numeric, categorical, fills, encoded)


def fit_forecast(train: DataFrame, columns: list[str], settings: ForestSettings = ForestSettings()) -> FittedForecast:
    """Fit the imputing, encoding forest pipeline on training rows."""
    encoding = describe_encoding(train, columns)
    numeric, categorical, fills = encoding.numeric, encoding.categorical, encoding.fill_values
    stages = [SQLTransformer(statement=imputer_statement(numeric, categorical, fills))]
    vector_inputs = [f"{c}__in" for c in numeric]
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=[f"{c}__in" for c in categorical],
                outputCols=[f"{c}__idx" for c in categorical],
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            )
        )
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}__idx" for c in categorical],
                outputCols=[f"{c}__ohe" for c in categorical],
                dropLast=True,
                handleInvalid="error",
            )
        )
        vector_inputs += [f"{c}__ohe" for c in categorical]
    stages.append(VectorAssembler(inputCols=vector_inputs, outputCol="_features", handleInvalid="keep"))
    stages.append(
        RandomForestRegressor(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_prediction",
            numTrees=settings.estimators,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf,
            featureSubsetStrategy="all",
            maxBins=settings.max_bins,
            maxMemoryInMB=settings.max_memory_mb,
            seed=settings.random_state,
        )
    )
    # Training rows are monthly series (small at any scale); a few partitions
    # let the forest's per-level aggregations run in parallel.
    labelled = train.withColumn("_label", F.col(TARGET).cast("double")).repartition(settings.partitions).persist()
    try:
        model = Pipeline(stages=stages).fit(labelled)
    finally:
        labelled.unpersist()
    if categorical:
        indexer = model.stages[1]
        names = list(numeric)
        for c, labels in zip(categorical, indexer.labelsArray):
            names += [f"{c}_{label}" for label in labels]
        encoding.encoded_names = names
    return FittedForecast(model, encoding)


def predictions(fitted: FittedForecast, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Model predictions with the requested columns kept."""
    scored = fitted.model.transform(rows)
    return scored.select(*keep, F.col("_prediction").alias("predicted"))


def forest_predictions(fitted: FittedForecast, features: DataFrame, split: DataFrame) -> DataFrame:
    """(keys, sample, actual, predicted) for every feature row."""
    rows = features.join(split_labels(split), KEYS)
    return predictions(fitted, rows, [*KEYS, "sample", F.col(TARGET).cast("double").alias("actual")])


def stand_in_predictions(features: DataFrame, split: DataFrame) -> DataFrame:
    """The rolling three-month mean as a model-free prediction."""
    return features.join(split_labels(split), KEYS).select(
        *KEYS,
        "sample",
        F.col(TARGET).cast("double").alias("actual"),
        F.col("sales_rolling_mean_3").cast("double").alias("predicted"),
    )


def metric_columns(actual: Column, predicted: Column) -> list[Column]:
    """rows, mae, rmse, r2 as aggregate expressions (ANSI-safe)."""
    err = actual - predicted
    sse = F.sum(err * err)
    sst = F.count(actual) * F.var_pop(actual)
    r2 = F.when(sst > 0, 1 - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        r2.alias("r2"),
    ]


def regression_metrics(pairs: DataFrame) -> DataFrame:
    """MAE, RMSE and R-squared over all (actual, predicted) pairs."""
    return pairs.agg(*metric_columns(F.col("actual"), F.col("predicted")))


def generalization_metrics(pairs: DataFrame, max_gap: float = 0.15) -> DataFrame:
    """Train and test metrics side by side with the R-squared gap."""
    by_side = pairs.groupBy("sample").agg(*metric_columns(F.col("actual"), F.col("predicted")))
    wide = by_side.agg(
        *[
            F.max(F.when(F.col("sample") == side, F.col(m))).alias(f"{side}_{m}")
            for side in ("train", "test")
            for m in ("mae", "rmse", "r2", "rows")
        ]
    )
    return wide.select(
        "train_mae", "train_rmse", "train_r2", "test_mae", "test_rmse", "test_r2",
        (F.col("train_r2") - F.col("test_r2")).alias("r2_gap"),
        ((F.col("train_r2") - F.col("test_r2")) <= max_gap).alias("acceptable"),
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
    )


def residuals(pairs: DataFrame) -> DataFrame:
    """Test actuals, predictions, residuals and the shared axis range."""
    test = pairs.where(F.col("sample") == "test")
    bounds = test.agg(
        F.least(F.min("actual"), F.min("predicted")).alias("axis_min"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("axis_max"),
        F.count_if(F.col("predicted").isNull()).alias("_null_predictions"),
    )
    checked = bounds.select(
        "axis_min",
        "axis_max",
        "_null_predictions",
    )
    # The check is part of an output column, as Spark drops columns that nobody reads.
    residual = F.when(
        F.col("_null_predictions") > 0, F.raise_error(F.lit("Null prediction among test rows")).cast("double")
    ).otherwise(F.col("actual") - F.col("predicted"))
    return test.crossJoin(F.broadcast(checked)).select(
        "item_type", "supplier_group", "period_date", "actual", "predicted",
        residual.alias("residual"), "axis_min", "axis_max",
    )


def residual_histogram(residual_rows: DataFrame, bins: int = 30) -> DataFrame:
    """Test residuals in equal-width bins."""
    return equal_width_histogram(residual_rows, "residual", bins)


def learning_curve_sizes(n: int, fractions=(0.35, 0.48, 0.61, 0.74, 0.87, 1.0)) -> list[int]:
    sizes: list[int] = []
    for f in fractions:
        s = max(8, min(n, int(f * n)))
        if s not in sizes:
            sizes.append(s)
    return sizes


def learning_curve(
    train: DataFrame, test: DataFrame, columns: list[str], settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train and test MAE of forests refitted on growing prefixes of the train rows."""
    positioned = keyed_positions(train, KEYS)

    def errors(size: int) -> list[tuple]:
        subset = positioned.where(F.col("_pos") < size).drop("_pos")
        fitted = fit_forecast(subset, columns, settings)
        rows = []
        for sample, data in (("train", subset), ("test", test)):
            scored = predictions(fitted, data, [F.col(TARGET).cast("double").alias("actual")])
            mae = scored.agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
            rows.append((size, sample, mae))
        return rows

    points = side_by_side(train.sparkSession, [partial(errors, size) for size in learning_curve_sizes(train.count())])
    return train.sparkSession.createDataFrame(
        [row for rows in points for row in rows], "train_rows bigint, sample string, mae double"
    )


def backtest_folds(periods: list, test_months: int = 4, folds: int = 3) -> list[list]:
    """Blocks of months to test on, latest first. A block needs at least one month before it."""
    periods = sorted(periods)
    starts = [len(periods) - test_months * fold for fold in range(1, folds + 1)]
    return [periods[start : start + test_months] for start in starts if start > 0]


def backtest_predictions(
    features: DataFrame,
    columns: list[str],
    test_months: int = 4,
    folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predictions for the feature rows of past months, each from a forest fitted on earlier rows only.

    For each block of months the forest is fitted anew, fill values and categories included, so no tested
    month has a part in its own forecast. Result: the keys, ``retail_sales``, ``sales_lag_1``, ``predicted``, ``fold`` (1 is
    the latest block) and ``train_rows``.
    """
    blocks = backtest_folds([row.period_date for row in features.select("period_date").distinct().collect()], test_months, folds)
    if not blocks:
        raise ValueError("A backtest needs months before the tested ones")

    def tested_block(fold: int, block: list) -> DataFrame:
        train = features.where(F.col("period_date") < F.lit(block[0]))
        fitted = fit_forecast(train, columns, settings)
        tested = features.where(F.col("period_date").between(F.lit(block[0]), F.lit(block[-1])))
        return predictions(fitted, tested, [*KEYS, TARGET, "sales_lag_1"]).withColumns(
            {"fold": F.lit(fold), "train_rows": F.lit(train.count()).cast("long")}
        )

    return reduce(
        DataFrame.unionAll,
        side_by_side(
            features.sparkSession, [partial(tested_block, fold, block) for fold, block in enumerate(blocks, 1)]
        ),
    )


def forecast_backtest(tested: DataFrame) -> DataFrame:
    """Errors of the forecast in past months, beside those of repeating the month before.

    ``tested`` are rows of ``backtest_predictions``. One row for each tested month: ``period_date``, ``fold``,
    ``train_rows``, ``test_rows``, ``mae``, ``rmse`` and ``naive_mae``.
    """
    actual, predicted = F.col(TARGET).cast("double"), F.col("predicted")
    return (
        tested.groupBy("period_date", "fold", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(actual - predicted)).alias("mae"),
            F.sqrt(F.avg((actual - predicted) ** 2)).alias("rmse"),
            F.avg(F.abs(actual - F.col("sales_lag_1"))).alias("naive_mae"),
        )
        .orderBy("period_date")
    )


def forecast_range(forecast: DataFrame, tested: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Every forecast with a range that held for at least the ``coverage`` share of past months.

    ``tested`` are rows of ``backtest_predictions``. The margin is the smallest past error of the series that this share of
    its errors doesn't exceed; a series that was never tested takes that of all series.
    """
    series = ["item_type", "supplier_group"]
    errors = tested.select(*series, F.abs(F.col(TARGET) - F.greatest("predicted", F.lit(0.0))).alias("error"))
    reaching = F.min(F.when(F.col("part") >= coverage, F.col("error")))
    own = (
        errors.withColumn("part", F.cume_dist().over(Window.partitionBy(*series).orderBy("error")))
        .groupBy(*series)
        .agg(F.count("*").alias("tested_months"), reaching.alias("own_margin"))
    )
    common = errors.agg(F.expr(f"percentile_disc({coverage}) WITHIN GROUP (ORDER BY error)").alias("common_margin"))
    amount, margin = F.col("forecast_retail_sales"), F.col("margin")
    return (
        forecast.join(own, series, "left")
        .crossJoin(F.broadcast(common))
        .withColumn("margin", F.coalesce("own_margin", "common_margin"))
        .select(
            *series, "period_date", "forecast_retail_sales",
            F.coalesce("tested_months", F.lit(0)).cast("long").alias("tested_months"),
            "margin",
            F.greatest(amount - margin, F.lit(0.0)).alias("lower_sales"),
            (amount + margin).alias("upper_sales"),
        )
    )


def item_forecast(forecast: DataFrame, stage: DataFrame, series: DataFrame, groups: DataFrame, months: int = 3) -> DataFrame:
    """Split the forecast of each series over its items by their sales in its last ``months`` months.

    ``series`` are the monthly series of the stage rows and ``groups`` their supplier groups. Months that a series skips
    don't count. An item with negative sales gets nothing; if no item sold anything, all get the same share.
    """
    keys = ["item_type", "supplier_group"]
    latest = Window.partitionBy(*keys).orderBy(F.col("period_date").desc())
    recent = series.withColumn("_back", F.row_number().over(latest)).where(F.col("_back") <= months)
    items = (
        stage.join(groups.select("supplier", "supplier_group"), "supplier")
        .join(recent.select(*keys, "period_date"), [*keys, "period_date"])
        .groupBy(*keys, "item_code")
        .agg(F.greatest(F.sum("rtl_sales"), F.lit(0.0)).alias("weight"))
    )
    # Totals are joined back, as one series may have most of the items.
    totals = items.groupBy(*keys).agg(F.sum("weight").alias("total"), F.count("*").alias("items"))
    share = F.when(F.col("total") > 0, F.try_divide("weight", "total")).otherwise(1 / F.col("items"))
    return (
        items.join(totals, keys)
        .join(forecast.select(*keys, "period_date", "forecast_retail_sales"), keys)
        .withColumn("share", share)
        .select(
            *keys, "item_code", "period_date", "share",
            (F.col("share") * F.col("forecast_retail_sales")).alias("forecast_retail_sales"),
        )
    )


def forecast_next_month(fitted: FittedForecast, next_rows: DataFrame) -> DataFrame:
    """Predicted next-month retail sales per series, floored at zero."""
    if next_rows.isEmpty():
        raise ValueError("No series has enough history for a next-month forecast")
    scored = fitted.model.transform(next_rows)
    return scored.select(
        "period_date", "calendar_year", "cal_month_num", "item_type", "supplier_group",
        F.greatest(F.col("_prediction"), F.lit(0.0)).alias("forecast_retail_sales"),
    )


def stand_in_forecast(next_rows: DataFrame) -> DataFrame:
    """The rolling mean floored at zero, shaped like a forecast."""
    return next_rows.select(
        "period_date", "calendar_year", "cal_month_num", "item_type", "supplier_group",
        F.greatest(F.col("sales_rolling_mean_3"), F.lit(0.0)).alias("forecast_retail_sales"),
    )


def forecast_by_item_type(forecast: DataFrame) -> DataFrame:
    """Total next-month forecast per item type, largest first."""
    return (
        forecast.groupBy("item_type")
        .agg(F.sum("forecast_retail_sales").alias("forecast_retail_sales"))
        .orderBy(F.col("forecast_retail_sales").desc(), "item_type")
    )
