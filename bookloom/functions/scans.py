"""Ordered scans per key that stay parallel when one key is huge.

A running total per book ordered by message id is, written naively, a window
partitioned by book: every event of a book lands in one task. One anthology can
carry a large share of all events, so that task would hold a large share of the
log. Here the order key is cut into buckets (for message ids: ranges of delivery
time). The running total is taken inside each (key, bucket), the bucket totals
(one row per key and bucket, a small table) get their own prefix sum, and the two
are added. No task ever sees more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Message ids hold the delivery time in ms from bit 22 up; shifting by 40 more
# bits gives buckets of 2**18 ms (about 4.4 minutes) of delivery time. A book
# delivered in a burst then still splits into many buckets (at 10,000 messages a
# second for one book, a bucket holds about 2.6 million rows), while a year of log
# gives each key at most about 120,000 buckets for the per-key offset pass.
MESSAGE_BUCKET_BITS = 40


def message_bucket(order_col: str = "message_id", bits: int = MESSAGE_BUCKET_BITS) -> Column:
    """Bucket of a message id: a coarse, order-preserving range of delivery time."""
    return F.shiftright(F.col(order_col), bits)


def running_sums(df: DataFrame, keys: Sequence[str], order: str, values: Mapping[str, Column],
                 bucket: Column | None = None, tie_breaker: str | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` per ``keys`` in ``order``.

    ``order`` (with ``tie_breaker`` when given) must be unique within a key:
    collapse exact copies first and carry their count as a weight. ``bucket`` must
    be a non-decreasing function of ``order``; it defaults to :func:`message_bucket`.
    """
    order_cols = [order] + ([tie_breaker] if tie_breaker else [])
    keys = list(keys)
    bucket = message_bucket(order) if bucket is None else bucket
    staged = df.withColumn("_bucket", bucket)
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", value.cast("long"))
    inner = (Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name in values:
        staged = staged.withColumn(f"_in_{name}", F.sum(f"_v_{name}").over(inner))

    totals = staged.groupBy(*keys, "_bucket").agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values])
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}")
          for name in values])

    joined = staged.join(offsets, on=[*keys, "_bucket"], how="inner")
    for name in values:
        joined = joined.withColumn(name, F.col(f"_in_{name}") + F.col(f"_o_{name}"))
    drop = ["_bucket"] + [f"_{p}_{name}" for name in values for p in ("v", "in", "o")]
    return joined.drop(*drop)


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                      out: str, bucket: Column) -> DataFrame:
    """``value`` of the previous row per key in ``order`` (null for the first row).

    Bucketed like :func:`running_sums`: the previous row inside the same bucket is a
    ``lag``; the first row of a bucket takes the last value of the nearest earlier
    non-empty bucket, found on the small table of per-bucket last values.
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    staged = staged.withColumn("_lag", F.lag(value).over(inner))
    lasts = staged.groupBy(*keys, "_bucket").agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    prior = Window.partitionBy(*keys).orderBy("_bucket")
    carried = lasts.select(*keys, "_bucket", F.lag("_last").over(prior).alias("_carry"))
    joined = staged.join(carried, on=[*keys, "_bucket"], how="inner")
    return (joined.withColumn(out, F.when(F.col("_lag").isNotNull(), F.col("_lag"))
                              .otherwise(F.col("_carry")))
            .drop("_bucket", "_lag", "_carry"))
