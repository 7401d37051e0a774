"""Round trips and reruns: ingest, history merge, report export/import, streams against batch."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import health
from fleetlens.sources.tables import read_results, read_table
from fleetlens.streaming import jobs as streams
from tests.compare import assert_same
from tests.rows import frame


def test_streamed_watch_equals_batch_after_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    jobs = health.build_jobs(read_table(spark, root, "job_polls"))
    batch_progress = health.job_progress(jobs)
    batch_verdicts = health.job_completion(health.poll_activity(jobs))
    out = f"{scratch}/watch"
    first = streams.stream_job_progress(spark, root, out)
    again = streams.stream_job_progress(spark, root, out)  # restart: nothing new, same answer
    for got in (first, again):
        assert got.exceptAll(batch_progress).count() == 0 and batch_progress.exceptAll(got).count() == 0
    verdicts = streams.stream_job_completion(spark, root, out)
    assert verdicts.exceptAll(batch_verdicts).count() == 0 and batch_verdicts.exceptAll(verdicts).count() == 0


def test_polls_arriving_run_by_run_all_count(spark, data_dir, scratch):
    """Runs in separate files, one file per micro-batch, newest run first, with a restart before the last file."""
    polls = read_table(spark, f"{data_dir}/sf0.01", "job_polls")
    runs = [r[0] for r in polls.groupBy("run_id").agg(F.max("observed_ts").alias("t")).orderBy(F.desc("t")).select("run_id").collect()]
    live, out = f"{scratch}/live", f"{scratch}/watch"
    for k in range(4):
        polls.where(F.col("run_id").isin(runs[k::4])).coalesce(1).write.mode("append").parquet(f"{live}/job_polls.parquet")
        if k >= 2:
            progress = streams.stream_job_progress(spark, live, out, max_files=1)
            verdicts = streams.stream_job_completion(spark, live, out, max_files=1)
    jobs = health.build_jobs(polls)
    assert_same(progress, health.job_progress(jobs).toPandas())
    assert verdicts.select("run_id").distinct().count() == len(runs)
    assert_same(verdicts, streams.completion_from_updates(streams.poll_activity(polls)).toPandas())


def test_stream_ingest_does_not_depend_on_batches(spark, scratch):
    # made up: two captures of one measurement and a file collected twice, in either order of arrival
    text = "  read: IOPS={}, BW=1.0MiB/s\n"
    row = lambda i, path, iops, ts="2026-01-01T00:00:00Z": (i, "c", "n", "t", "r", ts, "text", text.format(iops), None, path)
    rows = [row("a", "p1", 100), row("b", "p2", 200), row("d", "p3", 300, "junk"), row("e", "p3", 300, "2026-01-02T00:00:00Z")]
    for name, order in {"forward": rows, "backward": rows[::-1]}.items():
        live = f"{scratch}/{name}"
        frame(spark, "clusters", []).write.parquet(f"{live}/clusters.parquet")
        for r in order:
            frame(spark, "captures", [r]).coalesce(1).write.mode("append").parquet(f"{live}/captures.parquet")
            got = streams.results_stream_ingest(spark, live, f"{live}/out", max_files=1)
        assert [r["iops_read"] for r in got.collect()] == [100.0]
