"""Values that tend to occur together: frequent pairs with their lift."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.workspace import new_run_dir


def frequent_pairs(holdings: DataFrame, holder: str, item: str, support: float = 0.01) -> DataFrame:
    """(item_a, item_b, n_both, n_a, n_b, lift) per pair of items that a share of at least
    ``support`` of all holders have in common; item_a comes first by code point.

    Repeated holdings count once; rows without a holder or an item do not count. An item
    below the support cannot be in a frequent pair, so such items go before pairs are
    formed. What remains are at most 1 / support times as many items as the average holder
    has, so neither a holder of everything nor the pair counts grow with the input. Holders
    with the same items are counted once together.
    """
    spark = holdings.sparkSession
    path = new_run_dir(spark, "holdings")
    held = holdings.select(F.col(holder).alias("holder"), F.col(item).alias("item"))
    held.where("holder IS NOT NULL AND item IS NOT NULL").distinct().write.parquet(path)
    held = spark.read.schema(held.schema).parquet(path)

    holders = held.select("holder").distinct().count()
    least = max(1, math.ceil(Decimal(str(support)) * holders))
    frequent = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    sets = (
        held.join(frequent.select("item"), "item")
        .groupBy("holder").agg(F.array_sort(F.collect_list("item")).alias("items"))
        .groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    )
    firsts = sets.select("items", "n", F.posexplode("items").alias("at", "item_a"))
    pairs = (
        firsts.select("item_a", "n", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
        .groupBy("item_a", "item_b").agg(F.sum("n").alias("n_both"))
        .where(F.col("n_both") >= least)
    )
    for side in ("a", "b"):
        pairs = pairs.join(frequent.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    lift = F.col("n_both").cast("double") * holders / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("item_a", "item_b", "n_both", "n_a", "n_b", lift.alias("lift"))
