"""Exact statistics that stay distributed.

Spark's exact ``percentile`` merges every distinct value of a group into one
aggregation buffer in one task.  ``exact_quantiles`` instead finds order
statistics in three distributed passes:

1. approximate quantiles (fixed-size sketches) give ``buckets - 1`` cut
   points per group, collected to the driver (a bounded list);
2. each value's bucket is the number of cut points below it, so buckets are
   contiguous value ranges; bucket sizes (at most ``buckets`` rows per group)
   locate the bucket and local rank of every needed order statistic;
3. only the buckets holding a needed rank are ranked, on distinct values with
   their counts, by a window partitioned per bucket.

Quantiles interpolate linearly: the p-quantile of n sorted values sits at
position p(n - 1) counting from 0, as numpy, pandas and DuckDB's
``quantile_cont`` define it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultcast.sources.storage import cut_lineage

DEFAULT_BUCKETS = 128
SKETCH_ACCURACY = 20000


def _cut_points(values: DataFrame, groups: list[str], buckets: int) -> DataFrame:
    probs = [j / buckets for j in range(1, buckets)]
    sketch = values.groupBy(*groups).agg(F.percentile_approx("_v", probs, SKETCH_ACCURACY).alias("_cuts"))
    rows = sketch.collect()
    fields = [values.schema[g] for g in groups] + [T.StructField("_cuts", T.ArrayType(T.DoubleType()))]
    return values.sparkSession.createDataFrame(
        [tuple(r[g] for g in groups) + ([float(c) for c in r["_cuts"]],) for r in rows], T.StructType(fields)
    )


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: list[float],
    groups: list[str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    Returns one row per (group, probability): the group columns, ``prob`` and
    ``quantile``.  Nulls are ignored; a group without values has no rows.
    """
    groups = list(groups or [])
    col = F.col(value) if isinstance(value, str) else value
    values = df.select(*groups, col.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # The input is read twice (sketch, then bucket counts); caching the single
    # value column keeps that to one evaluation of an expensive input plan.
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = _cut_points(values, groups, buckets)
        join_on = groups if groups else None
        bucketed = (
            (values.join(F.broadcast(cuts), join_on) if join_on else values.crossJoin(F.broadcast(cuts)))
            .withColumn("_b", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))))
            .drop("_cuts")
        )
        # Distinct values with counts per bucket: small, and read by two branches.
        counted = cut_lineage(bucketed.groupBy(*groups, "_b", "_v").agg(F.count(F.lit(1)).alias("_c")))
    finally:
        values.unpersist()
    per_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    sizes = (
        counted.groupBy(*groups, "_b")
        .agg(F.sum("_c").alias("_bn"))
        .withColumn("_bstart", F.sum("_bn").over(per_group.orderBy("_b")) - F.col("_bn"))
        .withColumn("_n", F.sum("_bn").over(per_group))
    )
    wanted = F.array(
        *[
            F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("prob"), F.lit(kind).alias("_kind"))
            for i, p in enumerate(probs)
            for kind in ("lo", "hi")
        ]
    )
    position = F.col("prob") * (F.col("_n") - 1)
    targets = (
        sizes.select(*groups, "_n")
        .distinct()
        .select(*groups, "_n", F.inline(wanted))
        .withColumn("_pos", position)
        .withColumn("_rank", F.when(F.col("_kind") == "lo", F.floor("_pos")).otherwise(F.ceil("_pos")).cast("long"))
    )
    located = targets.join(sizes.drop("_n"), groups, "inner") if groups else targets.crossJoin(sizes.drop("_n"))
    located = located.where((F.col("_bstart") <= F.col("_rank")) & (F.col("_rank") < F.col("_bstart") + F.col("_bn")))
    located = located.withColumn("_local", F.col("_rank") - F.col("_bstart"))
    needed = located.select(*groups, "_b").distinct()
    in_needed = counted.join(F.broadcast(needed), [*groups, "_b"], "left_semi")
    ranked = in_needed.withColumn(
        "_vstart", F.sum("_c").over(Window.partitionBy(*groups, "_b").orderBy("_v")) - F.col("_c")
    )
    picked = located.join(ranked, [*groups, "_b"], "inner").where(
        (F.col("_vstart") <= F.col("_local")) & (F.col("_local") < F.col("_vstart") + F.col("_c"))
    )
    frac = F.col("_pos") - F.floor("_pos")
    result = picked.groupBy(*groups, "_i", "prob").agg(
        F.max(F.when(F.col("_kind") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_kind") == "hi", F.col("_v"))).alias("_hi"),
        F.max(frac).alias("_frac"),
    )
    return result.select(
        *groups,
        "prob",
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("quantile"),
    )


def quantile_columns(
    df: DataFrame,
    value: str | Column,
    named_probs: dict[str, float],
    groups: list[str] | None = None,
) -> DataFrame:
    """Exact quantiles as one row per group with one column per name."""
    groups = list(groups or [])
    long = exact_quantiles(df, value, list(named_probs.values()), groups)
    aggs = [F.max(F.when(F.col("prob") == float(p), F.col("quantile"))).alias(name) for name, p in named_probs.items()]
    return long.groupBy(*groups).agg(*aggs)


def safe_correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; 0 when undefined.

    Undefined means fewer than two complete pairs or a constant side; the
    ratio is guarded with ``try_divide`` so ANSI mode never raises.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    ratio = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    return F.coalesce(F.when(F.count(xs) >= 2, ratio), F.lit(0.0))


def equal_width_histogram(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins between its min and max.

    Bin i (1..bins) spans [lo + (i-1)w, lo + iw), the last also holding the
    maximum; empty bins are returned with 0.  When all values are equal, one
    bin (1, lo, hi) holds every row.  The bin table is generated from the
    one-row range, so it is bounded by ``bins``.
    """
    spark = values.sparkSession
    v = values.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    bounds = v.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.count(F.lit(1)).alias("_n"))
    bounds = bounds.where(F.col("_n") > 0).withColumn("_w", (F.col("hi") - F.col("lo")) / bins)
    bin_ids = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    table = (
        bin_ids.crossJoin(F.broadcast(bounds))
        .where((F.col("hi") > F.col("lo")) | (F.col("bin") == 1))
        .select(
            "bin",
            F.when(F.col("hi") > F.col("lo"), F.col("lo") + (F.col("bin") - 1) * F.col("_w"))
            .otherwise(F.col("lo"))
            .alias("bin_start"),
            F.when(F.col("hi") > F.col("lo"), F.col("lo") + F.col("bin") * F.col("_w"))
            .otherwise(F.col("hi"))
            .alias("bin_end"),
        )
    )
    raw_bin = F.floor((F.col("_v") - F.col("lo")) / F.col("_w")).cast("int") + 1
    assigned = v.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("hi") > F.col("lo"), F.least(raw_bin, F.lit(bins))).otherwise(F.lit(1)).alias("bin")
    )
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        table.join(counts, "bin", "left")
        .select("bin", "bin_start", "bin_end", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
        .orderBy("bin")
    )


def descending_positions(df: DataFrame, value: str, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_pos``: 0-based position by ``value`` descending, ties by ``key``.

    Rows are split into value ranges by approximate quantile cut points (a
    bounded list collected once), numbered within each range and shifted by
    the sizes of the ranges before it, so no window spans the whole table.
    """
    keyed = df.withColumn("_desc", -F.col(value).cast("double"))
    probs = [j / buckets for j in range(1, buckets)]
    cuts_row = keyed.agg(F.percentile_approx("_desc", probs, SKETCH_ACCURACY).alias("_cuts")).first()
    cuts = [float(c) for c in (cuts_row["_cuts"] or [])]
    cut_array = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucketed = keyed.withColumn("_b", F.size(F.filter(cut_array, lambda c: c < F.col("_desc"))))
    local = bucketed.withColumn("_local", F.row_number().over(Window.partitionBy("_b").orderBy("_desc", key)) - 1)
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.sum("_size").over(Window.orderBy("_b")) - F.col("_size"))
    return (
        local.join(F.broadcast(offsets.select("_b", "_offset")), "_b")
        .withColumn("_pos", F.col("_offset") + F.col("_local"))
        .drop("_b", "_offset", "_local", "_desc")
    )
