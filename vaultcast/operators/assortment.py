"""Items over time: one spelling for each sale, changes from year to year, classes and store stock.

The stage table keeps texts as the source spells them. Reports that follow an item or a supplier over
the years need one name for each, so ``conform_sales`` comes first where names matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultcast.functions.numbers import exact_sums, summed
from vaultcast.functions.stats import descending_positions
from vaultcast.operators.cleaning import SALE_KEY, TEXT_FALLBACKS, over_stage, with_period_date

UNKNOWN_ITEM = TEXT_FALLBACKS["item_code"]

#: Texts that an item's other rows can fill in, with what stands for a missing one.
FILLED = {name: fallback for name, fallback in TEXT_FALLBACKS.items() if name != "item_code"}

#: Ranked items whose running total one task adds up.
RANK_BLOCK = 100_000


def usual_texts(rows: DataFrame) -> DataFrame:
    """For each item code the supplier, type and description that most of its rows have, as ``usual_<column>``.

    Ties go to the smallest text. A column without any known value is null.
    """
    stacked = ", ".join(f"'{name}', {name}" for name in FILLED)
    fallback = F.create_map(*(F.lit(text) for pair in FILLED.items() for text in pair))[F.col("field")]
    counted = (
        rows.where(F.col("item_code") != UNKNOWN_ITEM)
        .selectExpr("item_code", f"stack({len(FILLED)}, {stacked}) as (field, value)")
        .where(F.col("value") != fallback)
        .groupBy("item_code", "field", "value")
        .agg((-F.count("*")).alias("order"))
    )
    first = F.struct("order", "value")
    return counted.groupBy("item_code").agg(
        *(F.min(F.when(F.col("field") == name, first))["value"].alias(f"usual_{name}") for name in FILLED)
    )


def conform_sales(stage: DataFrame) -> DataFrame:
    """Sales with texts in upper case and missing ones filled from the item's other rows.

    Stage rows that are then equal but for their description become one; ``stage_rows`` counts them.
    """
    upper = stage.select(*(F.upper(name).alias(name) if name in TEXT_FALLBACKS else name for name in [*SALE_KEY, "item_description"]))
    filled = {
        name: F.when(F.col(name) == fallback, F.coalesce(f"usual_{name}", name)).otherwise(F.col(name))
        for name, fallback in FILLED.items()
    }
    merged = (
        upper.join(usual_texts(upper), "item_code", "left")
        .withColumns(filled)
        .groupBy(*SALE_KEY)
        .agg(F.min("item_description").alias("item_description"), F.count("*").alias("stage_rows"))
    )
    return with_period_date(merged).select(
        "calendar_year", "cal_month_num", "period_date", "supplier", "item_code", "item_type", "item_description",
        "rtl_sales", "rtl_transfers", "whs_sales", "stage_rows",
    )


def explain_sales_change(sales: DataFrame) -> DataFrame:
    """Each supplier's retail sales beside the year before, by items added, dropped and kept.

    ``sales`` are conformed. Only pairs of years with sales in all twelve months are compared.
    """
    complete = (
        sales.groupBy("calendar_year").agg(F.countDistinct("cal_month_num").alias("months")).where("months = 12")
    )
    # One row for each year, so small whatever the feed holds.
    compared = complete.select("calendar_year").join(
        complete.select((F.col("calendar_year") + 1).alias("calendar_year")), "calendar_year"
    )
    yearly = sales.groupBy("supplier", "item_code", "calendar_year").agg(F.sum("rtl_sales").alias("sales"))
    # A year's sales count for that year and, as the earlier ones, for the next.
    none = F.lit(None).cast("double")
    side = lambda year, now, before: F.struct(year.alias("calendar_year"), now.alias("now"), before.alias("before"))
    year, amount = F.col("calendar_year"), F.col("sales")
    sides = yearly.select(
        "supplier", "item_code", F.inline(F.array(side(year, amount, none), side(year + 1, none, amount)))
    ).join(F.broadcast(compared), "calendar_year")
    items = sides.groupBy("supplier", "item_code", "calendar_year").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    added, dropped = F.col("before").isNull(), F.col("now").isNull()
    kept = ~added & ~dropped
    total = lambda name, which=F.lit(True): F.coalesce(F.sum(F.when(which, F.col(name))), F.lit(0.0))
    return items.groupBy("supplier", "calendar_year").agg(
        total("now").alias("retail_sales"),
        total("before").alias("previous_retail_sales"),
        F.count_if(added).alias("added_items"),
        F.count_if(dropped).alias("dropped_items"),
        F.count_if(kept).alias("kept_items"),
        total("now", added).alias("added_sales"),
        total("before", dropped).alias("dropped_sales"),
        total("now", kept).alias("kept_sales"),
        total("before", kept).alias("kept_previous_sales"),
    )


def item_sales(stage: DataFrame, months: int = 12) -> DataFrame:
    """Retail sales of every known item in the last ``months`` months that have stage rows."""
    latest = stage.select("period_date").distinct().orderBy(F.col("period_date").desc()).limit(months)
    return (
        stage.where(F.col("item_code") != UNKNOWN_ITEM)
        .join(F.broadcast(latest), "period_date")
        .groupBy("item_code")
        .agg(*(part.alias(name) for name, part in exact_sums({"retail_sales": F.col("rtl_sales")}).items()))
        .select("item_code", F.round(summed("retail_sales"), 2).alias("retail_sales"))
    )


def range_review(items: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Class items by the part of all sales that better-selling ones hold: A below ``a_share``, B below ``b_share``.

    ``items`` is a written table of ``item_sales``, as it is read several times. Negative and infinite totals have no weight.
    Running totals are added up block by block, so no task ranks all items.
    """
    finite = (F.col("retail_sales") > 0) & (F.col("retail_sales") < 1e24)
    weight = F.when(finite, F.col("retail_sales")).otherwise(0.0).cast("decimal(38, 2)")
    ranked = (
        descending_positions(items, "retail_sales", "item_code")
        .withColumn("weight", weight)
        .withColumn("block", F.floor(F.col("_pos") / RANK_BLOCK))
    )
    sums = ranked.groupBy("block").agg(F.sum("weight").alias("sum"))
    blocks = sums.select(
        "block",
        (F.sum("sum").over(Window.orderBy("block")) - F.col("sum")).alias("earlier"),
        F.sum("sum").over(Window.partitionBy()).cast("double").alias("all"),
    )
    inside = F.sum("weight").over(Window.partitionBy("block").orderBy("_pos"))
    through = F.col("earlier") + F.col("inside")
    share = lambda amount: F.coalesce(F.try_divide(amount.cast("double"), "all"), F.lit(0.0))
    before = share(through - F.col("weight"))
    return (
        ranked.withColumn("inside", inside)
        .join(F.broadcast(blocks), "block")
        .select(
            "item_code",
            "retail_sales",
            (F.col("_pos") + 1).cast("long").alias("sales_rank"),
            share(through).alias("cumulative_share"),
            F.when(F.col("all") == 0, "C").when(before < a_share, "A").when(before < b_share, "B").otherwise("C").alias("abc_class"),
        )
    )


def store_stock(stage: DataFrame) -> DataFrame:
    """Stock of every known item in the stores at the end of each month in which it has rows.

    Transfers bring stock and retail sales take it. The feed doesn't say what the stores held at first, so
    ``opening_stock`` is the least amount with which stock never falls below zero. Infinite measures count as 0.
    """
    finite = lambda name: F.when(F.abs(name) < float("inf"), F.col(name)).otherwise(0.0)
    amounts = {"retail_transfers": finite("rtl_transfers"), "retail_sales": finite("rtl_sales")}
    parts = exact_sums(amounts)
    monthly = (
        stage.where(F.col("item_code") != UNKNOWN_ITEM)
        .groupBy("item_code", "period_date")
        .agg(*(part.alias(name) for name, part in parts.items()))
    )
    item = Window.partitionBy("item_code")
    change = lambda part: F.col(f"retail_transfers_{part}") - F.col(f"retail_sales_{part}")
    running = {f"net_{part}": F.sum(change(part)).over(item.orderBy("period_date")) for part in ("decimal", "rest")}
    opening = F.greatest(-F.min("net").over(item), F.lit(0.0))
    return (
        monthly.withColumns(running)
        .withColumn("net", summed("net"))
        .withColumn("opening", opening)
        .select(
            "item_code",
            "period_date",
            *(F.round(summed(name), 2).alias(name) for name in amounts),
            F.round("opening", 2).alias("opening_stock"),
            F.round(F.col("opening") + F.col("net"), 2).alias("store_stock"),
        )
    )


# What the reports return, as DuckDB statements over ``sales_feed``.

_UPPER = ", ".join(f"replace(upper({name}), 'ß', 'SS') AS {name}" for name in TEXT_FALLBACKS)
_USUAL = ", ".join(
    f"usual_{name} AS (SELECT item_code, {name} AS usual FROM shouted WHERE {name} <> '{fallback}'"
    f" GROUP BY item_code, {name} QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY count(*) DESC, {name}) = 1)"
    for name, fallback in FILLED.items()
)
_CONFORMED = f"""
shouted AS (SELECT calendar_year, cal_month_num, period_date, {_UPPER}, rtl_sales, rtl_transfers, whs_sales FROM stage),
{_USUAL},
conformed AS (
  SELECT calendar_year, cal_month_num, period_date, supplier, item_code, item_type, min(item_description) AS item_description,
         rtl_sales, rtl_transfers, whs_sales, count(*) AS stage_rows
  FROM (
    SELECT s.* REPLACE ({", ".join(
        f"CASE WHEN s.{name} = '{fallback}' AND s.item_code <> '{UNKNOWN_ITEM}' THEN coalesce(usual_{name}.usual, s.{name})"
        f" ELSE s.{name} END AS {name}"
        for name, fallback in FILLED.items()
    )})
    FROM shouted AS s {" ".join(f"LEFT JOIN usual_{name} ON usual_{name}.item_code = s.item_code" for name in FILLED)}
  )
  GROUP BY ALL
)
"""
CONFORM_SALES_SQL = over_stage(f", {_CONFORMED} SELECT * FROM conformed")

EXPLAIN_SALES_CHANGE_SQL = over_stage(f""", {_CONFORMED},
complete AS (SELECT calendar_year AS y FROM conformed GROUP BY 1 HAVING count(DISTINCT cal_month_num) = 12),
yearly AS (SELECT supplier, item_code, calendar_year AS y, sum(rtl_sales) AS sales FROM conformed GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.supplier, b.supplier) AS supplier, coalesce(a.y, b.y + 1) AS y, a.sales AS now, b.sales AS before
  FROM yearly AS a FULL JOIN yearly AS b ON a.supplier = b.supplier AND a.item_code = b.item_code AND a.y = b.y + 1
)
SELECT supplier, y AS calendar_year, coalesce(sum(now), 0) AS retail_sales, coalesce(sum(before), 0) AS previous_retail_sales,
       count(*) FILTER (before IS NULL) AS added_items, count(*) FILTER (now IS NULL) AS dropped_items,
       count(*) FILTER (now IS NOT NULL AND before IS NOT NULL) AS kept_items,
       coalesce(sum(now) FILTER (before IS NULL), 0) AS added_sales,
       coalesce(sum(before) FILTER (now IS NULL), 0) AS dropped_sales,
       coalesce(sum(now) FILTER (before IS NOT NULL), 0) AS kept_sales,
       coalesce(sum(before) FILTER (now IS NOT NULL), 0) AS kept_previous_sales
FROM pairs WHERE y IN (FROM complete) AND y - 1 IN (FROM complete) GROUP BY ALL
""")

RANGE_REVIEW_SQL = over_stage(f""", items AS (
  SELECT item_code, round(sum(rtl_sales), 2) AS retail_sales FROM stage
  WHERE item_code <> '{UNKNOWN_ITEM}'
    AND period_date IN (SELECT DISTINCT period_date FROM stage ORDER BY 1 DESC LIMIT 12)
  GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY retail_sales DESC, item_code) AS sales_rank,
         CAST(greatest(retail_sales, 0) AS DECIMAL(38, 2)) AS weight FROM items
), shares AS (
  SELECT *, sum(weight) OVER (ORDER BY sales_rank) AS through, sum(weight) OVER () AS total FROM ranked
)
SELECT item_code, retail_sales, sales_rank, CASE WHEN total = 0 THEN 0 ELSE through::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN total = 0 THEN 'C' WHEN (through - weight)::DOUBLE / total::DOUBLE < 0.8 THEN 'A'
            WHEN (through - weight)::DOUBLE / total::DOUBLE < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares
""")

STORE_STOCK_SQL = over_stage(f""", monthly AS (
  SELECT item_code, period_date, sum(if(isfinite(rtl_transfers), rtl_transfers, 0)) AS brought,
         sum(if(isfinite(rtl_sales), rtl_sales, 0)) AS sold
  FROM stage WHERE item_code <> '{UNKNOWN_ITEM}' GROUP BY ALL
), running AS (
  SELECT *, sum(brought - sold) OVER (PARTITION BY item_code ORDER BY period_date) AS net FROM monthly
), opened AS (SELECT *, greatest(0, -min(net) OVER (PARTITION BY item_code)) AS opening FROM running)
SELECT item_code, period_date, round(brought, 2) AS retail_transfers, round(sold, 2) AS retail_sales,
       round(opening, 2) AS opening_stock, round(opening + net, 2) AS store_stock
FROM opened
""")
