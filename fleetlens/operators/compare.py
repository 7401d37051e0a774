"""Cluster comparison, baseline regression checks, trends and their summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.catalog import BASELINE_METRICS, COMPARE_METRICS, METRICS, TREND_METRICS, Metric
from fleetlens.functions.columns import pct
from fleetlens.operators.common import better_of, long_metrics, pick_per_key, previous_in_sequence
from fleetlens.operators.history import latest_results, recent_results
from fleetlens.sources.tables import clean_results


def _values(metrics: Sequence[Metric], side: str) -> Column:
    """The metrics of a row as one struct column ``side``."""
    return F.struct(*[F.col(m.key).cast("double").alias(m.key) for m in metrics]).alias(side)


def _metric_pairs(joined: DataFrame, metrics: Sequence[Metric], keep: Sequence[str]) -> DataFrame:
    """One row per metric that both structs ``_first`` and ``_second`` hold: ``keep``, metric, ``_a`` and ``_b``.

    Sides are joined once per test and taken apart afterwards, so a shuffle moves one row per test, not per metric.
    """
    cells = [F.struct(F.lit(m.key).alias("metric"), F.col(f"_first.{m.key}").alias("_a"), F.col(f"_second.{m.key}").alias("_b")) for m in metrics]
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("_a", "_b")]
    return joined.select(*keep, F.inline(F.array(*cells))).where(known[0] & known[1])


def _sides(latest: DataFrame, metrics: Sequence[Metric], pairs: DataFrame | None, left: str, right: str) -> DataFrame:
    """The latest results of each compared pair of clusters, matched by test, one row per metric.

    With ``pairs`` (columns ``left``, ``right``) the pair list drives two
    equi-joins.  Without it every ordered pair of distinct clusters sharing
    a test is compared: an equi-join on the test whose output
    is, by definition, quadratic in the number of clusters.
    """
    a = latest.select(F.col("cluster_name").alias(left), "test_name", _values(metrics, "_first"))
    b = latest.select(F.col("cluster_name").alias(right), "test_name", _values(metrics, "_second"))
    if pairs is None:
        joined = a.join(b, "test_name").where(F.col(left) != F.col(right))
    else:
        joined = pairs.select(left, right).distinct().join(a, left).join(b, [right, "test_name"])
    return _metric_pairs(joined, metrics, [left, right, "test_name"])


def compare_clusters(results: DataFrame, pairs: DataFrame | None = None, test: str | None = None) -> DataFrame:
    """Latest good results of two clusters matched by test, for ten metrics.

    ``difference`` = second - first; ``change_pct`` = difference / first * 100,
    or 0 when first is 0; status 'same' when equal, else 'improved' when the
    difference points the metric's better way, else 'degraded'.  A metric is
    skipped when either side is NULL.  ``pairs`` has columns first_cluster,
    second_cluster; by default every ordered pair of distinct clusters.
    ``test`` restricts the comparison to one test.
    """
    if test is not None:
        results = results.where(F.col("test_name") == test)
    latest = latest_results(results, [m.key for m in COMPARE_METRICS])
    j = _sides(latest, COMPARE_METRICS, pairs, "first_cluster", "second_cluster")
    diff = F.col("_b") - F.col("_a")
    up = better_of(F.col("metric")) == "higher"
    return j.select(
        "first_cluster", "second_cluster", "test_name", "metric",
        F.col("_a").alias("first_value"), F.col("_b").alias("second_value"),
        diff.alias("difference"),
        F.when(F.col("_a") == 0, F.lit(0.0)).otherwise(diff / F.col("_a") * 100.0).alias("change_pct"),
        F.when(F.col("_b") == F.col("_a"), "same").when(up == (diff > 0), "improved").otherwise("degraded").alias("status"),
    )


def baseline_status(base, cur, metric, tolerance: float):
    """(change_pct, status) columns of the baseline rules with a +-tolerance dead band."""
    change = F.when(base != 0, (cur - base) / base * 100.0)
    up = better_of(metric) == "higher"
    status = (
        F.when(base == 0, "undefined")
        .when(F.abs(change) <= tolerance, "similar")
        .when(up == (change > 0), "improved")
        .otherwise("regressed")
    )
    return change, status


def compare_to_baseline(
    results: DataFrame,
    baseline: str | None = None,
    current: str | None = None,
    tolerance: float = 5.0,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Regression check of a current cluster's latest good results against a baseline's, on nine metrics.

    Each side uses, per test, its error-free row with the greatest
    (timestamp, uuid).  ``change_pct`` is NULL and status 'undefined' when
    the baseline value is 0; within +-tolerance (inclusive) is 'similar';
    otherwise 'improved' or 'regressed' by the metric's better direction.
    With no clusters named, every ordered pair of distinct clusters is
    checked; with only one named, it is paired with every other cluster.
    """
    latest = latest_results(results, [m.key for m in BASELINE_METRICS])
    if baseline is not None and current is not None:
        spark = results.sparkSession
        pairs = spark.createDataFrame([(baseline, current)], "baseline_cluster string, current_cluster string")
    elif baseline is not None or current is not None:
        named = F.lit(baseline if current is None else current)
        others = latest.where(F.col("cluster_name") != named).select(F.col("cluster_name").alias("_other")).distinct()
        sides = (named, F.col("_other")) if current is None else (F.col("_other"), named)
        pairs = others.select(sides[0].alias("baseline_cluster"), sides[1].alias("current_cluster"))
    j = _sides(latest, BASELINE_METRICS, pairs, "baseline_cluster", "current_cluster")
    return _graded(j, ["baseline_cluster", "current_cluster", "test_name"], tolerance)


def _graded(pairs: DataFrame, keep: Sequence[str], tolerance: float) -> DataFrame:
    change, status = baseline_status(F.col("_a"), F.col("_b"), F.col("metric"), tolerance)
    return pairs.select(
        *keep, "metric", F.col("_a").alias("baseline_value"), F.col("_b").alias("current_value"),
        change.alias("change_pct"), status.alias("status"),
    )


def compare_result_sets(baseline: DataFrame, current: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Regression check of one set of results against another, such as two imported reports, whatever their clusters.

    Each set is represented, per test, by its error-free row with the greatest
    (timestamp, uuid); the rules are those of ``compare_to_baseline``.
    """
    def best(results: DataFrame, side: str) -> DataFrame:
        good = clean_results(results).where(F.col("error").isNull() & F.col("test_name").isNotNull())
        rows = good.select("test_name", "timestamp", "uuid", *[m.key for m in BASELINE_METRICS])
        return pick_per_key(rows, ["test_name"], ["timestamp", "uuid"]).select("test_name", _values(BASELINE_METRICS, side))

    joined = best(baseline, "_first").join(best(current, "_second"), "test_name")
    return _graded(_metric_pairs(joined, BASELINE_METRICS, ["test_name"]), ["test_name"], tolerance)


def saved_baseline_check(baseline: DataFrame, current: DataFrame, test: str | None = None, tolerance: float = 5.0) -> DataFrame:
    """Regression check of each cluster's results against a separately kept set, such as the history before an upgrade.

    Each set gives its latest good result per cluster and test, named by its uuid; the rules are those of
    ``compare_to_baseline``, with 'degraded' for the worse direction.  Tests found in one set only give no row.
    """
    def best(results: DataFrame, side: str, uuid: str) -> DataFrame:
        if test is not None:
            results = results.where(F.col("test_name") == test)
        return latest_results(results, [m.key for m in BASELINE_METRICS]).select(
            "cluster_name", "test_name", F.col("uuid").alias(uuid), _values(BASELINE_METRICS, side))

    keep = ["cluster_name", "test_name", "baseline_uuid", "current_uuid"]
    joined = best(baseline, "_first", "baseline_uuid").join(best(current, "_second", "current_uuid"), keep[:2])
    checked = _graded(_metric_pairs(joined, BASELINE_METRICS, keep), keep, tolerance)
    return checked.replace("regressed", "degraded", "status").select(
        *keep[:2], "metric", *keep[2:], "baseline_value", "current_value", "change_pct", "status")


def comparison_summary(comparison: DataFrame) -> DataFrame:
    """Count and share of each status per compared pair of a compare_clusters or compare_to_baseline output."""
    cols = comparison.columns
    left, right = ("first_cluster", "second_cluster") if "first_cluster" in cols else ("baseline_cluster", "current_cluster")
    counts = comparison.groupBy(F.col(left).alias("left_cluster"), F.col(right).alias("right_cluster"), "status").count()
    w = Window.partitionBy("left_cluster", "right_cluster")
    return counts.select(
        "left_cluster", "right_cluster", "status", "count",
        (F.col("count") * 100.0 / F.sum("count").over(w)).alias("share_pct"),
    )


def pair_report(comparison: DataFrame) -> DataFrame:
    """Per (first, second) pair of compare_clusters: improved, degraded, same, total and improved share."""
    return comparison.groupBy("first_cluster", "second_cluster").agg(
        F.count_if(F.col("status") == "improved").alias("improved"),
        F.count_if(F.col("status") == "degraded").alias("degraded"),
        F.count_if(F.col("status") == "same").alias("same"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("improved_pct", F.col("improved") * 100.0 / F.col("total"))


def common_tests(results: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Tests with an error-free result on both clusters of a pair (all ordered pairs by default)."""
    good = results.where(F.col("error").isNull()).select("cluster_name", "test_name").distinct()
    a = good.select(F.col("cluster_name").alias("left_cluster"), "test_name")
    b = good.select(F.col("cluster_name").alias("right_cluster"), "test_name")
    if pairs is None:
        return a.join(b, "test_name").where(F.col("left_cluster") != F.col("right_cluster")).select(
            "left_cluster", "right_cluster", "test_name")
    p = pairs.select("left_cluster", "right_cluster").distinct()
    return p.join(a, "left_cluster").join(b, ["right_cluster", "test_name"]).select(
        "left_cluster", "right_cluster", "test_name")


def metric_trends(results: DataFrame, limit: int = 10) -> DataFrame:
    """Per (cluster, test, metric): statistics over the newest ``limit`` results.

    Failed rows use up slots and count in ``total_runs``; a group with fewer
    than two rows, or a metric with fewer than two non-NULL values, gives no
    row.  first/latest are the oldest/newest non-NULL values by (timestamp,
    uuid); ``change_pct`` is 0 when first is 0; trend is 'Stable' when
    |change| < 5, else 'Up' or 'Down', ignoring which direction is better.
    """
    recent = recent_results(results, limit)
    w = Window.partitionBy("cluster_name", "test_name")
    recent = recent.withColumn("total_runs", F.count(F.lit(1)).over(w)).where(F.col("total_runs") >= 2)
    long = long_metrics(recent, TREND_METRICS, ["cluster_name", "test_name", "total_runs", "timestamp", "uuid"])
    order = F.struct("timestamp", "uuid")
    agg = long.groupBy("cluster_name", "test_name", "metric").agg(
        F.max("total_runs").alias("total_runs"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).where(F.col("_n") >= 2)
    first, latest = F.col("first_value"), F.col("latest_value")
    change = F.when(first == 0, F.lit(0.0)).otherwise((latest - first) / first * 100.0)
    return agg.select(
        "cluster_name", "test_name", "metric", "total_runs", "first_value", "latest_value",
        "mean_value", "min_value", "max_value", change.alias("change_pct"),
    ).withColumn(
        "trend",
        F.when(F.abs("change_pct") < 5, "Stable").when(F.col("change_pct") > 0, "Up").otherwise("Down"),
    )


def fleet_regression_scan(results: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Compare every run of each cluster with the cluster's previous run; list regressed metrics.

    A run's time is its earliest timestamp (ties by run_uuid); runs are put in
    sequence per (cluster, day) so a cluster with most of the runs is not
    sorted in one task.  Each side is
    restricted to its own run and uses, per test, the error-free row with the
    greatest (timestamp, uuid); the baseline rules then apply with the
    previous run as baseline.
    """
    df = clean_results(results).where(F.col("run_uuid").isNotNull())
    runs = df.groupBy("cluster_name", "run_uuid").agg(F.min("timestamp").alias("run_ts"))
    seq = previous_in_sequence(runs, ["cluster_name"], ["run_ts", "run_uuid"], "run_uuid",
                               F.date_trunc("day", "run_ts")).where(F.col("previous_run_uuid").isNotNull())
    good = df.where(F.col("error").isNull()).select(
        "cluster_name", "run_uuid", "test_name", "timestamp", "uuid", *[m.key for m in BASELINE_METRICS])
    best = pick_per_key(good, ["cluster_name", "run_uuid", "test_name"], ["timestamp", "uuid"])
    cur = best.select("cluster_name", "run_uuid", "test_name", _values(BASELINE_METRICS, "_second"))
    prev = best.select("cluster_name", F.col("run_uuid").alias("previous_run_uuid"), "test_name", _values(BASELINE_METRICS, "_first"))
    j = seq.select("cluster_name", "run_uuid", "previous_run_uuid").join(cur, ["cluster_name", "run_uuid"]).join(
        prev, ["cluster_name", "previous_run_uuid", "test_name"])
    keep = ["cluster_name", "run_uuid", "previous_run_uuid", "test_name"]
    return _graded(_metric_pairs(j, BASELINE_METRICS, keep), keep, tolerance).where("status = 'regressed'").drop("status")


def node_outliers(results: DataFrame, factor: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Nodes whose latest good result is worse than their cluster's median node by more than ``factor``.

    Per (cluster, node, test) the error-free row with the greatest
    (timestamp, uuid) is taken; per (cluster, test, metric) the median over
    those nodes comes from ``percentile_approx`` (a fixed-size sketch, so a
    cluster with very many nodes needs no more memory than a small one).  A
    node is listed when, for a lower-is-better metric, its value exceeds
    median * factor, or, for a higher-is-better metric, falls below
    median / factor.  Metrics without a direction and medians of 0 are
    skipped.  ``ratio`` is value / median.
    """
    keys = ["cluster_name", "node_name", "test_name"]
    directed = [m for m in METRICS if m.better]
    good = clean_results(results).where(F.col("error").isNull()).select(
        *keys, "timestamp", "uuid", *[m.key for m in directed])
    latest = pick_per_key(good, keys, ["timestamp", "uuid"])
    long = long_metrics(latest, directed, keys)
    medians = long.groupBy("cluster_name", "test_name", "metric").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("cluster_median"), F.count(F.lit(1)).alias("nodes"))
    j = long.join(medians, ["cluster_name", "test_name", "metric"]).where(F.col("cluster_median") != 0)
    lower_better = better_of(F.col("metric")) == "lower"
    worse = F.when(lower_better, F.col("value") > F.col("cluster_median") * factor).otherwise(
        F.col("value") < F.col("cluster_median") / factor)
    return j.where(worse).select(
        "cluster_name", "test_name", "metric", "node_name", "value", "cluster_median", "nodes",
        (F.col("value") / F.col("cluster_median")).alias("ratio"))


def fleet_standing(results: DataFrame) -> DataFrame:
    """Where each cluster's latest good result of every test and metric stands in the fleet.

    One row per (cluster, test, metric): the fleet's median, the difference from it,
    whether that is better or worse, and the rank (equal values share it).  The output
    grows with the number of clusters, not of cluster pairs; a window holds one value per cluster.
    """
    values = long_metrics(latest_results(results), COMPARE_METRICS, ["cluster_name", "test_name"])
    group = ["test_name", "metric"]
    fleet = values.groupBy(*group).agg(F.count("*").alias("clusters"), F.median("value").alias("fleet_median"))
    sign = F.when(better_of(F.col("metric")) == "lower", 1.0).otherwise(-1.0)
    ranked = values.withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy(sign * F.col("value"))))
    difference = F.col("value") - F.col("fleet_median")
    status = F.when(difference == 0, "same").when(difference * sign < 0, "improved").otherwise("degraded")
    return ranked.join(fleet, group).select(
        "cluster_name", "test_name", "metric", "value", "clusters", "fleet_median", difference.alias("difference"),
        pct(difference, F.col("fleet_median")).alias("change_pct"), status.alias("status"), "rank")
