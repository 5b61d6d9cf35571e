"""One-pass, bounded-memory estimates: distinct counts, quantiles, heavy hitters.

Distinct counts use Spark's DataSketches HLL sketch (``hll_sketch_agg``) and
quantiles its Greenwald-Khanna sketch (``percentile_approx``); both are partial
aggregates whose buffers have a fixed size however large the input grows, and both
merge across tasks. The HLL sketch keeps exact coupons while the distinct count is
small, so small counts come out exact, and its binary form can be stored and
unioned later (``hll_union_agg``). Exact extremes are added where a caller needs the
true minimum and maximum, since they cost one more field in the same aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^12 registers, about 4 KB per buffer, relative standard error
# about 1.6% once the sketch leaves its exact small-count mode.
HLL_LG_CONFIG_K = 12
# Quantile sketch accuracy: rank error at most 1/10,000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, column: str, name: str, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated number of distinct non-NULL values, in one pass."""
    sketch = F.hll_sketch_agg(F.col(column), lg_config_k)
    return df.agg(F.hll_sketch_estimate(sketch).alias(name))


def approx_quantiles(
    df: DataFrame,
    value: str | Column,
    quantiles: list[float],
    value_name: str,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per quantile: ``q`` and an approximate value present in the input.

    ``q = 0`` and ``q = 1`` are answered with the exact minimum and maximum from the
    same aggregate. With no non-NULL input every value is NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    qs = [float(q) for q in quantiles]
    summary = df.agg(
        F.percentile_approx(v, qs, accuracy).alias("__qs"),
        F.min(v).alias("__min"),
        F.max(v).alias("__max"),
    )
    rows = F.array(
        *[F.struct(F.lit(q).alias("q"), F.lit(i).alias("i")) for i, q in enumerate(qs)]
    )
    exploded = summary.select("__qs", "__min", "__max", F.explode(rows).alias("p"))
    picked = (
        F.when(F.col("p.q") == 0.0, F.col("__min"))
        .when(F.col("p.q") == 1.0, F.col("__max"))
        .otherwise(F.element_at("__qs", F.col("p.i") + 1))
    )
    return exploded.select(F.col("p.q").alias("q"), picked.alias(value_name))


def heavy_hitters(
    df: DataFrame, column: str, min_share: float, name: str = "n_rows_est"
) -> DataFrame:
    """Values that hold at least ``min_share`` of all rows, with estimated counts.

    One pass with Spark's frequent-items sketch: each task keeps a bounded number of
    values, NULL among them, so the memory and the shuffle do not grow with the distinct
    values. A count is exceeded by at most a tenth of ``min_share`` of all rows and never
    too low, so no value above the share is missed.
    """
    reported, tracked = math.ceil(2 / min_share), math.ceil(40 / min_share)
    top = df.agg(
        F.expr(f"approx_top_k(`{column}`, {reported}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    found = top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(min_share) * F.col("n"))
    return found.select(F.col("t.item").alias(column), F.col("t.count").alias(name))
