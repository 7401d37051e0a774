"""Jobs over the result history, thresholds and workload catalogue of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import compare, disks, history, insights, validate
from fleetlens.session import job_folder, stage
from fleetlens.sources.tables import read_results as _read_results
from fleetlens.sources.tables import read_table, table_path


def _results(spark: SparkSession, root: str) -> DataFrame:
    return _read_results(spark, table_path(root, "results"))


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """The whole result history with the fixed schema, NaN read as NULL."""
    return _results(spark, root)


def results_history(spark: SparkSession, root: str) -> DataFrame:
    """Every cluster's history, newest first, failed rows flagged."""
    return history.results_history(_results(spark, root))


def latest_results(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_results(_results(spark, root))


def recent_results(spark: SparkSession, root: str) -> DataFrame:
    return history.recent_results(_results(spark, root), limit=10)


def metric_table(spark: SparkSession, root: str) -> DataFrame:
    return history.metric_table(_results(spark, root))


def list_clusters(spark: SparkSession, root: str) -> DataFrame:
    return history.list_clusters(_results(spark, root))


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.cluster_summary(_results(spark, root))


def duplicate_measurements(spark: SparkSession, root: str) -> DataFrame:
    return history.duplicate_measurements(_results(spark, root))


def metric_trends(spark: SparkSession, root: str) -> DataFrame:
    return compare.metric_trends(_results(spark, root), limit=10)


def cluster_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Trend statistics of every (cluster, test, metric) over its last ten results."""
    return compare.metric_trends(_results(spark, root), limit=10)


def compare_clusters(spark: SparkSession, root: str) -> DataFrame:
    return compare.compare_clusters(_results(spark, root))


def compare_to_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Baseline rules over every ordered pair of distinct clusters."""
    return compare.compare_to_baseline(_results(spark, root))


def comparison_summary(spark: SparkSession, root: str) -> DataFrame:
    return compare.comparison_summary(compare.compare_clusters(_results(spark, root)))


def cluster_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Status counts of the latest-result comparison of every ordered cluster pair."""
    return compare.pair_report(compare.compare_clusters(_results(spark, root)))


def common_tests(spark: SparkSession, root: str) -> DataFrame:
    return compare.common_tests(_results(spark, root))


def fleet_regression_scan(spark: SparkSession, root: str) -> DataFrame:
    return compare.fleet_regression_scan(_results(spark, root))


def validate_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_thresholds(_results(spark, root), read_table(spark, root, "thresholds"))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    checks = validate.validate_thresholds(_results(spark, root), read_table(spark, root, "thresholds"))
    return validate.validation_summary(checks)


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.performance_summary(_results(spark, root))


def workload_analysis(spark: SparkSession, root: str) -> DataFrame:
    return insights.workload_analysis(_results(spark, root))


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    return insights.recommendations(_results(spark, root))


def latest_threshold_misses(spark: SparkSession, root: str) -> DataFrame:
    """Which clusters' latest benchmark results miss their thresholds: checks of the latest good
    result of every (cluster, test), summarised per cluster."""
    latest = history.latest_results(_results(spark, root))
    checks = validate.validate_thresholds(latest, read_table(spark, root, "thresholds"))
    return validate.validation_summary(checks, by="cluster_name")


def cluster_threshold_trend(spark: SparkSession, root: str) -> DataFrame:
    """Whether a cluster's disks degrade over time: per cluster, metric and month, the share of threshold
    checks failing over every good result of the history, and its change from the previous month."""
    checks = validate.validate_thresholds(_results(spark, root), read_table(spark, root, "thresholds"),
                                          keep=["timestamp"])
    return validate.threshold_trend(checks)


def node_outliers(spark: SparkSession, root: str) -> DataFrame:
    """One bad disk among healthy ones: nodes whose latest result is 1.5 times worse than their cluster's median node."""
    return compare.node_outliers(_results(spark, root))


def fleet_standing(spark: SparkSession, root: str) -> DataFrame:
    """Every cluster's latest results against the fleet's median, with its rank."""
    return compare.fleet_standing(_results(spark, root))


def fsync_breach_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a node's disk was too slow for the cluster store."""
    return validate.fsync_breach_episodes(_results(spark, root))


def instance_type_fitness(spark: SparkSession, root: str) -> DataFrame:
    """How well each machine type meets the disk thresholds, to choose hardware for control-plane nodes."""
    checks = validate.validate_thresholds(_results(spark, root), read_table(spark, root, "thresholds"))
    return validate.machine_fitness(checks, read_table(spark, root, "nodes"))


def saved_baseline_check(spark: SparkSession, root: str, since: str = "2026-06-01") -> DataFrame:
    """Every metric's verdict on the results from ``since`` on, against the history before; also writes the
    number of each status per cluster."""
    results, new = _results(spark, root), F.col("timestamp") >= F.lit(since).cast("timestamp_ntz")
    checked = stage(compare.saved_baseline_check(results.where(~new), results.where(new)), "saved_baseline_check")
    checked.groupBy("cluster_name", "status").count().write.parquet(job_folder(spark, "saved_baseline_check_counts"))
    return checked


def performance_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Since when a cluster's disks have been slower or faster."""
    return disks.performance_shifts(_results(spark, root))


def benchmark_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Control-plane nodes never tested, and tests that keep failing."""
    return disks.benchmark_coverage(read_table(spark, root, "nodes"), read_table(spark, root, "workloads"), _results(spark, root))


def disk_speed_impact(spark: SparkSession, root: str) -> DataFrame:
    """Whether slow disks cost API calls."""
    return disks.disk_speed_impact(read_table(spark, root, "operations"), _results(spark, root))
