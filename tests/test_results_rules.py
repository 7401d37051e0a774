"""Rules of grading, comparison, trends and run insights on hand-built rows."""

import datetime as dt

from fleetlens.operators import compare, history
from tests.rows import T0, result, results_df


def _status(df, key="uuid"):
    return {r[key]: r["status"] for r in df.collect()}


def test_latest_skips_failed_and_breaks_ties_by_uuid(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [result("u1", ts=T0, iops_read=1.0), result("u3", ts=later, error="boom"),
            result("u2", ts=T0, iops_read=2.0, node="other")]
    got = history.latest_results(results_df(spark, rows)).collect()
    assert [(r.uuid, r.iops_read) for r in got] == [("u2", 2.0)]


def test_compare_clusters_statuses(spark):
    rows = [result("a1", cluster="A", test="t", iops_read=100.0, iops_write=0.0, lat_clat_avg_us=7.0),
            result("b1", cluster="B", test="t", iops_read=101.0, iops_write=5.0, lat_clat_avg_us=7.0)]
    out = compare.compare_clusters(results_df(spark, rows)).where("first_cluster = 'A'").collect()
    got = {r.metric: (r.status, r.change_pct) for r in out}
    assert got["iops_read"][0] == "improved" and abs(got["iops_read"][1] - 1.0) < 1e-9
    assert got["iops_write"] == ("improved", 0.0)
    assert got["lat_clat_avg_us"] == ("same", 0.0)
    swapped = compare.compare_clusters(results_df(spark, rows)).where("first_cluster = 'B'").collect()
    assert {r.metric: r.status for r in swapped}["iops_read"] == "degraded"


def test_baseline_dead_band(spark):
    rows = [result("a", cluster="base", test="t", iops_read=100.0, iops_write=100.0, bw_read_mbs=0.0),
            result("b", cluster="cur", test="t", iops_read=105.0, iops_write=106.0, bw_read_mbs=5.0)]
    out = compare.compare_to_baseline(results_df(spark, rows), "base", "cur").collect()
    got = {r.metric: (r.status, r.change_pct) for r in out}
    assert got["iops_read"][0] == "similar"
    assert got["iops_write"][0] == "improved"
    assert got["bw_read_mbs"] == ("undefined", None)


def test_trend_uses_oldest_and_newest_non_null(spark):
    rows = [result(f"u{i}", ts=T0 + dt.timedelta(minutes=i), iops_read=v) for i, v in enumerate([None, 100.0, 105.0])]
    out = compare.metric_trends(results_df(spark, rows)).where("metric = 'iops_read'").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.first_value, r.latest_value, r.total_runs, r.trend) == (100.0, 105.0, 3, "Up")
    assert abs(r.change_pct - 5.0) < 1e-9
    single = compare.metric_trends(results_df(spark, rows[:1] + rows[1:2])).where("metric = 'iops_read'")
    assert single.count() == 0


def test_duplicate_measurements_null_keys_equal(spark):
    rows = [result("a", run=None, iops_read=1.0), result("b", run=None, iops_read=1.0), result("c", run=None, iops_read=2.0,
                                                                                               ts=T0 + dt.timedelta(seconds=1))]
    out = history.duplicate_measurements(results_df(spark, rows)).collect()
    assert len(out) == 1 and out[0].uuids == ["a", "b"] and out[0].same_values and out[0].copies == 2


def test_fleet_regression_scan_previous_run(spark):
    rows = [result("a", run="r1", ts=T0, test="t", iops_read=100.0),
            result("b", run="r2", ts=T0 + dt.timedelta(days=1), test="t", iops_read=80.0),
            result("c", run="r3", ts=T0 + dt.timedelta(days=2), test="t", iops_read=81.0)]
    out = compare.fleet_regression_scan(results_df(spark, rows)).collect()
    assert [(r.run_uuid, r.previous_run_uuid, r.metric) for r in out] == [("r2", "r1", "iops_read")]


def test_previous_in_sequence_matches_plain_lag(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from fleetlens.operators.common import previous_in_sequence

    # runs of two keys spread over several days, some days empty, ties on time broken by id
    rows = [("k1" if i % 3 else "k2", dt.datetime(2026, 1, 1) + dt.timedelta(hours=7 * i + (i % 5)), f"r{i:03d}")
            for i in range(60)] + [("k1", dt.datetime(2026, 1, 1), "r999")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, run string")
    fast = previous_in_sequence(df, ["k"], ["ts", "run"], "run", F.date_trunc("day", "ts"))
    plain = df.withColumn("previous_run", F.lag("run").over(Window.partitionBy("k").orderBy("ts", "run")))
    assert sorted(map(tuple, fast.select("k", "run", "previous_run").collect())) == sorted(
        map(tuple, plain.select("k", "run", "previous_run").collect()))


def test_comparisons_read_only_their_metric_columns(spark, data_dir):
    import contextlib
    import io
    import re

    from fleetlens.plans import history_jobs

    root = f"{data_dir}/sf0.001"
    for job in (history_jobs.compare_clusters, history_jobs.compare_to_baseline, history_jobs.fleet_regression_scan):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            job(spark, root).explain("formatted")
        schemas = re.findall(r"ReadSchema: struct<([^\n]*)", out.getvalue())
        assert schemas, job.__name__
        for schema in schemas:
            assert "runtime_ms" not in schema and "created_at" not in schema, (job.__name__, schema)


def test_swapping_sides_swaps_improved_and_degraded(spark, data_dir):
    from fleetlens.sources.tables import read_results

    results = read_results(spark, f"{data_dir}/odd/results.parquet")
    flip = {"improved": "degraded", "degraded": "improved", "same": "same"}
    out = compare.compare_clusters(results).collect()
    fwd = {(r.first_cluster, r.second_cluster, r.test_name, r.metric): r.status for r in out}
    assert fwd
    for (a, b, t, m), status in fwd.items():
        assert fwd[(b, a, t, m)] == flip[status]


def test_comparison_of_one_test_one_cluster_and_two_sets(spark):
    rows = results_df(spark, [
        result("a1", cluster="a", test="t1", iops_read=100.0), result("a2", cluster="a", test="t2", iops_read=10.0),
        result("b1", cluster="b", test="t1", iops_read=80.0), result("b2", cluster="b", test="t2", iops_read=10.0),
        result("c1", cluster="c", test="t1", iops_read=float("nan")), result("c2", cluster="c", test="t2", iops_read=20.0)])
    one = compare.compare_clusters(rows, test="t1").collect()
    assert {(r.first_cluster, r.second_cluster, r.test_name) for r in one} == {("a", "b", "t1"), ("b", "a", "t1")}
    against_a = compare.compare_to_baseline(rows, baseline="a").collect()
    assert {(r.baseline_cluster, r.current_cluster, r.test_name, r.status) for r in against_a} == {
        ("a", "b", "t1", "regressed"), ("a", "b", "t2", "similar"), ("a", "c", "t2", "improved")}
    assert {r.baseline_cluster for r in compare.compare_to_baseline(rows, current="a").collect()} == {"b", "c"}
    sets = compare.compare_result_sets(rows.where("cluster_name = 'a'"), rows.where("cluster_name = 'b'")).collect()
    assert {(r.test_name, r.metric, r.change_pct, r.status) for r in sets} == {
        ("t1", "iops_read", -20.0, "regressed"), ("t2", "iops_read", 0.0, "similar")}
