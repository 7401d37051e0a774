"""What disk benchmarks say about nodes over time: which were tested, when their speed changed, what slow disks cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.catalog import COMPARE_METRICS
from fleetlens.functions.columns import pct
from fleetlens.operators.common import as_of_join, long_metrics, metric_value
from fleetlens.operators.compare import baseline_status
from fleetlens.operators.health import control_plane_nodes, latest_snapshot
from fleetlens.operators.logs import timed_out
from fleetlens.operators.validate import grade
from fleetlens.sources.tables import clean_results

SERIES = ["cluster_name", "test_name", "metric"]


def disk_speed_impact(operations: DataFrame, results: DataFrame, limit_us: float = 10000, test: str = "fsync_write") -> DataFrame:
    """Timeouts, retries and failures of load runs by the grade of the cluster's last disk benchmark before the run.

    The grade is that of a maximum rule of ``limit_us`` on the 99th percentile of sync latency; runs without an
    earlier benchmark are 'unknown'.  Operations are summed per run before benchmarks are looked up,
    so the join has one row per run.
    """
    runs = operations.groupBy("run_id", "cluster_name").agg(
        F.convert_timezone(None, F.lit("UTC"), F.min("finished_ts")).alias("started"), F.count("*").alias("operations"),
        F.count_if(timed_out(F.col("error"))).alias("timeouts"), F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(~F.col("ok")).alias("failed"))
    benchmarks = clean_results(results).where(
        (F.col("test_name") == test) & F.col("error").isNull()).where("sync_p99_us is not null").select(
        "cluster_name", "timestamp", "uuid", "sync_p99_us")
    speed = F.col("benchmark.sync_p99_us")
    graded = as_of_join(runs, benchmarks, ["cluster_name"], "started", "timestamp", "benchmark").withColumn(
        "grade", F.when(speed.isNull(), "unknown").otherwise(grade(speed, F.lit(limit_us), F.lit("max"))))
    total = F.sum("operations")
    return graded.groupBy("grade").agg(
        F.count("*").alias("runs"), F.count_distinct("cluster_name").alias("clusters"), total.alias("operations"),
        *[pct(F.sum(c), total).alias(name) for c, name in
          (("timeouts", "timeout_pct"), ("retried", "retried_pct"), ("failed", "failed_pct"))])


def benchmark_coverage(nodes: DataFrame, workloads: DataFrame, results: DataFrame) -> DataFrame:
    """Every control-plane node of each cluster's latest snapshot with every test of the catalogue, run there or not.

    ``failed_since`` counts the failed attempts after the last good one, ``last_error`` is the newest of their errors.
    The catalogue's test names are repeated for each node, which is what the report lists.
    """
    current = control_plane_nodes(latest_snapshot(nodes))
    tests = workloads.agg(F.collect_set("test_name")).scalar()
    wanted = current.select("cluster_name", F.col("name").alias("node_name"), F.explode(tests).alias("test_name"))

    keys = ["cluster_name", "node_name", "test_name"]
    good = F.col("error").isNull()
    attempts = results.groupBy(*keys).agg(
        F.count("*").alias("attempts"), F.max(F.when(good, F.col("timestamp"))).alias("last_good_ts"))
    covered = wanted.join(attempts, keys, "left")
    unsolved = results.where(~good).join(covered.select(*keys, "last_good_ts"), keys).where(
        F.col("last_good_ts").isNull() | (F.col("timestamp") > F.col("last_good_ts")))
    failures = unsolved.groupBy(*keys).agg(
        F.count("*").alias("failed_since"), F.max_by("error", F.struct("timestamp", "uuid")).alias("last_error"))
    return covered.join(failures, keys, "left").select(
        *keys, F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_good_ts",
        F.coalesce("failed_since", F.lit(0)).alias("failed_since"), "last_error")


def performance_shifts(results: DataFrame, least: int = 10, tolerance: float = 5.0) -> DataFrame:
    """The moment at which each (cluster, test, metric) changed its level most clearly, over the whole history.

    A split into an earlier and a later part, each of ``least`` values or more, lowers the sum of squared
    differences from the mean by ``s * s * n / (a * b)``: ``s`` is the sum of the earlier part's differences from
    the mean of all ``n`` values, ``a`` and ``b`` are the sizes of the parts.  The greatest gain wins; gains within a billionth
    of the undivided sum count as equal, and the earliest of them is taken.  Series that are too short or constant give no row.

    Sums per day give the gain of every split between two days and a limit for those within a day, so only
    days that can hold the best split are sorted.  Results move as whole rows and are split into metrics afterwards.
    """
    good = clean_results(results).where(F.col("error").isNull()).withColumn("day", F.to_date("timestamp"))
    days = _possible_days(_daily_sums(good), least)

    at, a, s, n, equal = F.struct("timestamp", "uuid", "value"), F.col("a"), F.col("s"), F.col("n"), F.col("cost") * 1e-9
    earlier = Window.partitionBy(*SERIES, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda value, carried: F.coalesce(F.sum(value).over(earlier), F.lit(0)) + F.col(carried)
    splits = _with_values(good, days, [*SERIES[:2], "day"]).withColumn("at", at).withColumns(
        {"a": so_far(F.lit(1), "size_before"), "s": so_far(F.col("value") - F.col("mean"), "off_before")}).where(
        (a >= least) & (n - a >= least)).select(*SERIES, "at", "cost", "between_days", _gain(a, s, n).alias("gain"))
    leading = splits.where(F.col("between_days").isNull() | (F.col("between_days") - F.col("gain") <= equal))
    shifts = leading.withColumn("greatest", F.max("gain").over(Window.partitionBy(*SERIES))).where(
        F.col("greatest") - F.col("gain") <= equal).groupBy(*SERIES).agg(
        F.min("at").alias("shift"), F.min_by(pct(F.col("gain"), F.col("cost")), "at").alias("explained_pct"))

    later = at >= F.col("shift")
    parts = _with_values(good, shifts, SERIES[:2]).groupBy(*SERIES, "shift", "explained_pct").agg(
        F.count_if(~later).alias("before"), F.count_if(later).alias("after"),
        F.avg(F.when(~later, F.col("value"))).alias("mean_before"), F.avg(F.when(later, F.col("value"))).alias("mean_after"))
    change, status = baseline_status(F.col("mean_before"), F.col("mean_after"), F.col("metric"), tolerance)
    return parts.select(
        *SERIES, F.col("shift.uuid").alias("shift_uuid"), F.col("shift.timestamp").alias("shift_ts"), "before", "after",
        "mean_before", "mean_after", "explained_pct", change.alias("change_pct"), status.alias("status"))


def _gain(a: Column, s: Column, n: Column) -> Column:
    """By how much a split after ``a`` of ``n`` values lowers the squared differences, see ``performance_shifts``."""
    return s * s * n / (a * (n - a))


def _with_values(good: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Each row of ``wanted`` with the results of its ``keys`` and their finite ``value`` of its ``metric``."""
    value = metric_value(F.col("metric"), [m.key for m in COMPARE_METRICS])
    return good.join(wanted, keys).withColumn("value", value).where(F.abs("value") < float("inf"))


def _daily_sums(good: DataFrame) -> DataFrame:
    """Per series and day: number, total, range and spread (squared differences from the day's mean) of the values."""
    test_day = [*SERIES[:2], "day"]
    values = long_metrics(good.repartition(*test_day), COMPARE_METRICS, test_day).where(F.abs("value") < float("inf"))
    return values.groupBy(*SERIES, "day").agg(
        F.count("*").alias("size"), F.sum("value").alias("total"), (F.var_pop("value") * F.count("*")).alias("spread"),
        F.min("value").alias("low"), F.max("value").alias("high"))


def _possible_days(days: DataFrame, least: int) -> DataFrame:
    """The days that can hold the best split of their series, with what the days before them sum up to.

    Differences from the day's own mean never sum up to more than ``sqrt(spread * size) / 2``.  Within a day, ``s`` is
    at most that far beyond its values at the day's ends, which limits the gain of every split there.
    ``between_days`` is the greatest gain of a split between two days.
    """
    size, n, a, s = F.col("size"), F.col("n"), F.col("a"), F.col("s")
    series = Window.partitionBy(*SERIES)
    before = series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    off = F.col("total") - size * F.col("mean")
    sums = days.withColumns({
        "n": F.sum("size").over(series), "mean": F.sum("total").over(series) / F.sum("size").over(series),
        "varies": F.min("low").over(series) < F.max("high").over(series)}).where((n >= 2 * least) & F.col("varies")).withColumns({
            "cost": F.sum(F.col("spread") + off * off / size).over(series),
            "a": F.coalesce(F.sum(size).over(before), F.lit(0)), "s": F.coalesce(F.sum(off).over(before), F.lit(0))})

    first, last = F.greatest(a, F.lit(least)), F.least(a + size, n - least)
    farthest = F.greatest(F.abs(s), F.abs(s + off)) + F.sqrt(F.col("spread") * size) / 2
    limit = F.greatest(_gain(first, farthest, n), _gain(last, farthest, n))
    between_days = F.max(F.when((a >= least) & (n - a >= least), _gain(a, s, n))).over(series)
    return sums.withColumn("between_days", between_days).where(first <= last).where(
        F.col("between_days").isNull() | (F.col("between_days") - limit <= F.col("cost") * 1e-9)).select(
        *SERIES, "day", "n", "mean", "cost", "between_days", a.alias("size_before"), s.alias("off_before"))
