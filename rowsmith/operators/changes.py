"""Applying an award change feed to a snapshot, and reports about the feed.

The feed is delivered at least once: rows sharing a ``seq`` are copies of one event.
Order is decided by ``seq`` alone, never by arrival or delivery, so merging is
deterministic and idempotent: applying the same feed twice gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.temporal import utc_day_end, utc_year, whole_days_between
from rowsmith.specs import BADGE_PAYLOAD
from rowsmith.workspace import new_run_dir

UPSERT, DELETE = "upsert", "delete"
_MICROS_PER_DAY = 86_400_000_000


def events(feed: DataFrame) -> DataFrame:
    """One row per event (re-sent copies collapse)."""
    return feed.dropDuplicates(["seq"])


def valid_events(feed: DataFrame) -> DataFrame:
    """Events whose change is exactly ``upsert`` or ``delete``; others are ignored."""
    return feed.where(F.col("change").isin(UPSERT, DELETE))


def latest_events(feed: DataFrame, key: str = "_Id", payload=BADGE_PAYLOAD) -> DataFrame:
    """Per key, its valid event with the highest ``seq``.

    A ``max`` over a struct led by ``seq`` is a partial aggregate: a key changed many
    times is reduced map-side, and re-sent copies need no separate dedup pass.
    """
    packed = F.struct(F.col("seq"), F.col("change"), *[F.col(c) for c in payload])
    latest = valid_events(feed).groupBy(key).agg(F.max(packed).alias("e"))
    return latest.select(
        key, F.col("e.seq").alias("seq"), F.col("e.change").alias("change"),
        *[F.col(f"e.{c}").alias(c) for c in payload],
    )


def merge_changes(snapshot: DataFrame, feed: DataFrame, key: str = "_Id") -> DataFrame:
    """The snapshot with the feed applied: the latest event per key wins.

    A delete removes every snapshot row with the key; an upsert replaces them with
    exactly one row holding the event's payload. Rows whose key the feed never
    touches, NULL keys and repeated rows included, stay as they are. NULL keys never
    match; a hash of the row beside the key spreads them over the join's partitions.
    """
    cols = list(snapshot.columns)
    payload = [c for c in cols if c != key]
    latest = latest_events(feed, key, payload)
    touched = latest.select(key, F.lit(0).cast("long").alias("__spread"))
    spread = F.when(F.col(key).isNull(), F.xxhash64(*cols)).otherwise(0)
    untouched = snapshot.withColumn("__spread", spread).join(touched, [key, "__spread"], "left_anti")
    upserts = latest.where(F.col("change") == UPSERT).select(*cols)
    return untouched.select(*cols).unionByName(upserts)


def _null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])


def classify_changes(snapshot: DataFrame, feed: DataFrame, key: str = "_Id", slice_size: int = 1 << 20) -> DataFrame:
    """Label each event by what it does to the state it is applied to.

    Events apply in ``seq`` order. The state for a key before an event is the
    previous valid event for that key if there is one (an upsert leaves exactly its
    payload, a delete leaves nothing), otherwise the snapshot rows with the key.
    Upserts are ``insert``, ``unchanged`` or ``update``; deletes ``delete`` or
    ``delete_missing``; any other change is ``ignored``.

    Only snapshot rows whose key occurs in the feed are aggregated (semi join
    first). The events are stored without their copies, since three steps read them. The
    previous event per key is found slice by slice (see
    :func:`with_previous_event`), so one hot key never becomes one task.
    """
    payload = [c for c in snapshot.columns if c != key]
    spark, path = feed.sparkSession, new_run_dir(feed.sparkSession, "events")
    events(feed).select("seq", key, "change", *payload).write.parquet(path)
    stored = spark.read.parquet(path)
    ev = with_previous_event(stored, key, payload, slice_size)

    feed_keys = stored.select(key).distinct()
    snap = (
        snapshot.join(feed_keys, key, "left_semi")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("__snap_n"),
            F.max(F.struct(*[F.col(c) for c in payload])).alias("__snap_row"),
        )
    )
    joined = ev.join(snap, key, "left")

    has_prev = F.col("__prev").isNotNull()
    state_n = F.when(has_prev, F.when(F.col("__prev.c") == UPSERT, F.lit(1)).otherwise(F.lit(0))).otherwise(
        F.coalesce(F.col("__snap_n"), F.lit(0))
    )
    state_fields = [
        F.when(has_prev, F.col(f"__prev.{c}")).otherwise(F.col(f"__snap_row.{c}")) for c in payload
    ]
    same = _null_safe_equal([F.col(c) for c in payload], state_fields)
    outcome = (
        F.when(F.col("change") == UPSERT,
               F.when(state_n == 0, F.lit("insert"))
               .when((state_n == 1) & same, F.lit("unchanged"))
               .otherwise(F.lit("update")))
        .when(F.col("change") == DELETE,
              F.when(state_n > 0, F.lit("delete")).otherwise(F.lit("delete_missing")))
        .otherwise(F.lit("ignored"))
    )
    return joined.select("seq", key, "change", outcome.alias("outcome"))


def with_previous_event(ev: DataFrame, key: str, payload: list[str], slice_size: int = 1 << 20) -> DataFrame:
    """Add ``__prev``: the last valid event (change and payload) of the same key
    with a smaller ``seq``, NULL if none.

    A window per key would put a key changed millions of times into one task. The
    events are instead cut into slices of ``slice_size`` consecutive ``seq``
    values: a window inside each (key, slice) finds the previous event within the
    slice, and a second window, over one row per (key, slice), carries the last
    valid event of earlier slices in. No window partition holds more than
    ``slice_size`` events, or more than one row per slice of a key.
    """
    valid = F.col("change").isin(UPSERT, DELETE)
    packed = F.struct(F.col("seq").alias("s"), F.col("change").alias("c"), *[F.col(c).alias(c) for c in payload])
    ev = ev.withColumn("__slice", F.floor(F.col("seq") / F.lit(slice_size)))
    within = Window.partitionBy(key, "__slice").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("__prev_in", F.last(F.when(valid, packed), ignorenulls=True).over(within))
    per_slice = ev.groupBy(key, "__slice").agg(F.max(F.when(valid, packed)).alias("__last"))
    earlier = Window.partitionBy(key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(
        key, "__slice", F.last("__last", ignorenulls=True).over(earlier).alias("__carry")
    )
    out = ev.join(carry, [key, "__slice"], "left")
    return out.withColumn("__prev", F.coalesce("__prev_in", "__carry")).drop(
        "__slice", "__prev_in", "__carry"
    )


def delivery_profile(feed: DataFrame) -> DataFrame:
    """Per delivery: rows, events, re-sent rows, upserts, deletes, keys, arrival span."""
    per_event = feed.groupBy("delivery_id", "seq").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.first("change").alias("change"),
        F.first("_Id").alias("_Id"),
        F.min("arrived_at").alias("__first"),
        F.max("arrived_at").alias("__last"),
    )
    out = per_event.groupBy("delivery_id").agg(
        F.sum("__rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("change") == UPSERT).alias("n_upserts"),
        F.count_if(F.col("change") == DELETE).alias("n_deletes"),
        F.count_distinct("_Id").alias("n_ids"),
        F.min("__first").alias("first_arrival"),
        F.max("__last").alias("last_arrival"),
    )
    return out.select(
        "delivery_id", "n_rows", "n_events",
        (F.col("n_rows") - F.col("n_events")).alias("n_resent"),
        "n_upserts", "n_deletes", "n_ids", "first_arrival", "last_arrival",
    )


def partition_impact(snapshot: DataFrame, feed: DataFrame, key: str = "_Id", date_col: str = "_Date") -> DataFrame:
    """Award-year partitions that the merge changes, with rows removed and added.

    Removed rows are snapshot rows whose key the feed touches; added rows are the
    final upserts. Both sides are counted per year before they meet, and they meet
    by ``union`` plus ``groupBy`` so the NULL year is an ordinary group.
    """
    latest = latest_events(feed, key, [c for c in snapshot.columns if c != key])
    touched = latest.select(key)
    removed = (
        snapshot.join(touched, key, "left_semi")
        .groupBy(utc_year(date_col).alias("badge_year"))
        .agg(F.count(F.lit(1)).alias("rows_removed"), F.lit(0).cast("long").alias("rows_added"))
    )
    added = (
        latest.where(F.col("change") == UPSERT)
        .groupBy(utc_year(date_col).alias("badge_year"))
        .agg(F.lit(0).cast("long").alias("rows_removed"), F.count(F.lit(1)).alias("rows_added"))
    )
    return (
        removed.unionByName(added)
        .groupBy("badge_year")
        .agg(F.sum("rows_removed").cast("long").alias("rows_removed"),
             F.sum("rows_added").cast("long").alias("rows_added"))
    )


def late_deadline(date_col: str = "_Date", grace_days: int = 7) -> Column:
    """The last instant an event for this award time still counts: the end of its
    UTC day plus the grace period."""
    end = utc_day_end(date_col)
    return F.timestamp_micros(F.unix_micros(end) + F.lit(grace_days * _MICROS_PER_DAY))


def is_late(date_col: str = "_Date", arrival_col: str = "arrived_at", grace_days: int = 7) -> Column:
    return F.col(arrival_col) > late_deadline(date_col, grace_days)


def counted_upsert(date_col: str = "_Date", arrival_col: str = "arrived_at", grace_days: int = 7) -> Column:
    """An upsert with an award time that arrived in time to be counted."""
    return (
        (F.col("change") == UPSERT)
        & F.col(date_col).isNotNull()
        & ~is_late(date_col, arrival_col, grace_days)
    )


def late_changes(feed: DataFrame, grace_days: int = 7) -> DataFrame:
    """Upsert events arriving more than ``grace_days`` after their award day ended."""
    ev = events(feed).where(
        (F.col("change") == UPSERT) & F.col("_Date").isNotNull() & is_late("_Date", "arrived_at", grace_days)
    )
    return ev.select(
        "seq", "_Id", "_Date", "arrived_at",
        whole_days_between("_Date", "arrived_at").alias("delay_days"),
    )

