"""Level changes, baselines kept apart, and tests never run, on rows made up for the test."""

import contextlib
import datetime as dt
import io
import random
import re

from fleetlens.operators import compare, disks
from tests.rows import T0, frame, result, results_df


def test_level_change_is_found_across_days(spark):
    rnd = random.Random(3)
    levels = [100 + rnd.random() for _ in range(37)] + [200 + rnd.random() for _ in range(23)]
    moved = [result(f"u{i:03}", ts=T0 + dt.timedelta(hours=7 * i), lat_clat_avg_us=v) for i, v in enumerate(levels)]
    constant = [result(f"v{i:03}", test="t2", ts=T0 + dt.timedelta(hours=i), iops_read=5.0) for i in range(40)]
    short = [result(f"w{i:03}", test="t3", ts=T0 + dt.timedelta(hours=i), iops_read=float(i)) for i in range(19)]
    odd = [result("x1", error="broken", lat_clat_avg_us=9e9), result("x2", lat_clat_avg_us=float("nan")), result("x3", lat_clat_avg_us=float("inf"))]
    (shift,) = disks.performance_shifts(results_df(spark, moved + constant + short + odd)).collect()
    assert (shift["shift_uuid"], shift["before"], shift["after"], shift["status"]) == ("u037", 37, 23, "regressed")
    assert abs(shift["mean_before"] - sum(levels[:37]) / 37) < 1e-9 and shift["explained_pct"] > 99


def test_equal_gains_take_the_earliest_split(spark):
    # 10 low, 10 middle and 10 low values: both borders lower the cost alike
    values = [0.0] * 10 + [1.0] * 10 + [0.0] * 10
    rows = [result(f"u{i:03}", ts=T0 + dt.timedelta(hours=i), iops_read=v) for i, v in enumerate(values)]
    (shift,) = disks.performance_shifts(results_df(spark, rows)).collect()
    assert (shift["shift_uuid"], shift["mean_before"], shift["change_pct"], shift["status"]) == ("u010", 0.0, None, "undefined")


def test_best_split_of_busy_days_copies_and_unknown_times(spark):
    """Against a search over all splits: many values a day, rows stored twice, and rows without a time, which come first."""
    rnd = random.Random(5)
    rows, series = [], {}
    for k in range(12):
        level, at = 100.0, T0
        for i in range(rnd.randint(20, 90)):
            at += dt.timedelta(minutes=rnd.choice((1, 50, 1500)))
            level *= rnd.choice((1, 1, 1, 1.1, 0.9))
            found = (at if rnd.random() < 0.9 else None, f"u{k:02}-{i:03}", round(level + rnd.random(), 3))
            copies = rnd.choice((1, 1, 2, 3))
            series.setdefault(f"t{k}", []).extend([found] * copies)
            rows += [result(found[1], test=f"t{k}", ts=found[0], sync_avg_us=found[2])] * copies

    def best(found):
        found.sort(key=lambda x: (x[0] is not None, x))
        values, n = [x[2] for x in found], len(found)
        mean = sum(values) / n
        gains = {i: sum(v - mean for v in values[:i]) ** 2 * n / (i * (n - i)) for i in range(10, n - 9) if found[i][0]}
        shift = found[max(gains, key=gains.get)]
        before = found.index(shift)
        return shift[1], before, n - before, round(sum(values[:before]) / before, 6), round(sum(values[before:]) / (n - before), 6)

    got = {r["test_name"]: (r["shift_uuid"], r["before"], r["after"], round(r["mean_before"], 6), round(r["mean_after"], 6))
           for r in disks.performance_shifts(results_df(spark, rows)).collect()}
    assert got == {test: best(found) for test, found in series.items()}


def test_level_changes_shuffle_whole_results_and_days(spark):
    shifts = disks.performance_shifts(results_df(spark, [result("a", iops_read=5.0)]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        shifts.explain()
    # results by day for the sums, by day for the splits and by test for the means; the rest are days and single splits
    assert len(re.findall(r"Exchange hashpartitioning", out.getvalue())) <= 7


def test_a_set_checked_against_itself_is_similar(spark):
    same = results_df(spark, [result("a", iops_read=5.0, cpu_sys_pct=0.0), result("b", cluster="c2", iops_read=7.0), result("c", test="t2", error="x")])
    found = {(r["cluster_name"], r["metric"]): r["status"] for r in compare.saved_baseline_check(same, same).collect()}
    assert found == {("c1", "iops_read"): "similar", ("c1", "cpu_sys_pct"): "undefined", ("c2", "iops_read"): "similar"}


def test_untested_nodes_and_open_failures_are_listed(spark):
    control = {"node-role.kubernetes.io/control-plane": ""}
    columns = frame(spark, "nodes", []).columns
    node = lambda i, name, labels, day: tuple(
        {"row_id": i, "name": name, "labels": labels, "cluster_name": "c1", "snapshot_ts": T0 + dt.timedelta(days=day)}.get(c) for c in columns)
    nodes = frame(spark, "nodes", [node(1, "gone", control, 0), node(2, "n1", control, 1), node(3, "n2", control, 1), node(4, "worker", {}, 1)])
    workloads = spark.createDataFrame([("t1",), ("t2",)], "test_name string")
    at = lambda h: T0 + dt.timedelta(hours=h)
    results = results_df(spark, [
        result("a", ts=at(0), error="old"), result("b", ts=at(1)), result("c", ts=at(2), error="x"), result("d", ts=at(3), error=""),
        result("e", test="t9"), result("f", node="worker")])
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in disks.benchmark_coverage(nodes, workloads, results).collect()}
    never = (0, None, 0, None)
    assert found == {("n1", "t1"): (4, at(1), 2, ""), ("n1", "t2"): never, ("n2", "t1"): never, ("n2", "t2"): never}
