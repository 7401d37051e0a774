"""Shared building blocks of the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.catalog import METRIC_BY_KEY, Metric


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], how: str = "max") -> DataFrame:
    """Keep one row per key: the one with the greatest (or least) ``order`` tuple.

    Written as an aggregate of a struct whose leading fields are the order
    columns, so Spark combines partial winners on the map side before the
    shuffle: a key holding a third of all rows still ships one row per task.
    NULL order values rank below any value.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    agg = F.max_by if how == "max" else F.min_by
    packed = agg(F.struct(*[F.col(c) for c in rest]), rank).alias("_pick")
    out = df.groupBy(*keys).agg(packed).select(*keys, "_pick.*")
    return out.select(*df.columns)


def metric_value(metric: Column, columns: Iterable[str]) -> Column:
    """The value of the result column named by ``metric`` (a string column), as double."""
    expr = None
    for name in columns:
        value = F.col(name).cast("double")
        expr = F.when(metric == name, value) if expr is None else expr.when(metric == name, value)
    return expr


def long_metrics(df: DataFrame, metrics: Sequence[Metric], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, metric) with a non-NULL, non-NaN value: ``keep`` + metric, value."""
    cells = F.array(*[F.struct(F.lit(m.key).alias("metric"), F.col(m.key).cast("double").alias("value")) for m in metrics])
    out = df.select(*keep, F.inline(cells))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def better_of(metric: Column) -> Column:
    """'higher', 'lower' or NULL for a metric name column, from the metric catalogue."""
    pairs = []
    for key, m in METRIC_BY_KEY.items():
        if m.better:
            pairs += [F.lit(key), F.lit(m.better)]
    return F.element_at(F.create_map(*pairs), metric)


def dedupe(df: DataFrame, keys: Sequence[str], tiebreak: str) -> DataFrame:
    """One row per key, the one with the least ``tiebreak`` value (copies of a row collapse)."""
    return pick_per_key(df, keys, [tiebreak], how="min")


def previous_in_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str], item: str,
                         bucket: Column) -> DataFrame:
    """Add ``previous_<item>``: the item just before each row in ``order`` within ``keys``.

    A plain ``lag`` over a window partitioned by ``keys`` sorts a whole key in
    one task, which a hot key cannot afford.  Here rows are windowed per
    (keys, bucket) instead, where ``bucket`` is a coarse, order-compatible
    value such as the day of the first ordering column; the first row of a
    bucket takes the last item of the nearest earlier bucket, looked up in a
    table holding one row per (keys, bucket).
    """
    keys = list(keys)
    prev = f"previous_{item}"
    b = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_prev_in_bucket", F.lag(item).over(in_bucket))
    last = b.groupBy(*keys, "_bucket").agg(F.max_by(item, F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.withColumn("_prev_bucket_last", F.lag("_last").over(across)).drop("_last")
    out = b.join(carry, [*keys, "_bucket"], "left")
    return out.withColumn(prev, F.coalesce("_prev_in_bucket", "_prev_bucket_last")).drop(
        "_bucket", "_prev_in_bucket", "_prev_bucket_last")


def running_max(df: DataFrame, keys: Sequence[str], position: str, value: Column, out: str,
                span: int = 4096) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the key's rows at or before each row's integer ``position``.

    A running window over a whole key sorts that key in one task.  Here the
    positions are cut into spans of ``span``: rows are windowed per (key,
    span), and each span adds the maximum of all earlier spans, taken from a
    running window over one row per (key, span).  No task holds more than a
    span of one key plus that key's span summaries.  Positions must be unique
    within a key.
    """
    keys = list(keys)
    b = df.withColumn("_span", F.floor(F.col(position) / span)).withColumn("_v", value)
    in_span = Window.partitionBy(*keys, "_span").orderBy(position).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_in_span", F.max("_v").over(in_span))
    spans = b.groupBy(*keys, "_span").agg(F.max("_v").alias("_span_max"))
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carry = spans.select(*keys, "_span", F.max("_span_max").over(before).alias("_before"))
    out_df = b.join(carry, [*keys, "_span"], "left")
    return out_df.withColumn(out, F.greatest("_in_span", "_before")).drop("_span", "_v", "_in_span", "_before")


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, time: str, name: str) -> DataFrame:
    """``left`` with a struct column ``name``: the latest row of ``right`` under the same keys whose ``time`` is not after ``at``.

    NULL where there is none or ``at`` is NULL; rows of ``right`` without a time never match.  Of several
    rows at one time the greatest (by its other columns, in order) is taken, so these must be orderable; NULL keys equal each other.

    Both sides are laid on one time line per key, cut into days: each day is ordered by itself and takes over the
    latest row of the days before, from a table with one row per key and day.  So a key with
    very many rows is not sorted in one task, and no row is compared with all others of its key.
    """
    keys = list(keys)
    rest = [c for c in right.columns if c not in keys and c != time]
    found = F.struct(F.col(time), *rest).alias("_found")
    known = right.where(F.col(time).isNotNull()).select(*keys, F.col(time).alias("_at"), found)
    asked = left.select(*keys, F.col(at).alias("_at"), F.struct(*left.columns).alias("_left"))
    line = asked.unionByName(known, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    same = [*keys, "_day"]
    in_day = Window.partitionBy(*same).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy(*same).agg(F.max("_found").alias("_latest")).select(*same, F.max("_latest").over(before).alias("_carried"))
    marked = line.withColumn("_own", F.max("_found").over(in_day)).where(F.col("_left").isNotNull())
    a, b = marked.alias("a"), days.alias("b")
    matched = a.join(b, reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in same]), "left")
    latest = F.when(F.col("a._at").isNotNull(), F.coalesce("_own", "_carried"))
    return matched.select("a._left.*", latest.alias(name))
