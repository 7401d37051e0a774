"""Streaming jobs over a data folder, each run until the available input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import job_folder
from fleetlens.streaming import jobs


def stream_job_progress(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_job_progress(spark, root, job_folder(spark, "stream_job_progress"))


def stream_job_completion(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_job_completion(spark, root, job_folder(spark, "stream_job_completion"))


def build_job_watch(spark: SparkSession, root: str) -> DataFrame:
    return jobs.build_job_watch(spark, root, job_folder(spark, "build_job_watch"))


def stream_readiness(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stream_readiness(spark, root, job_folder(spark, "stream_readiness"))


def results_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = jobs.results_stream_ingest(spark, root, job_folder(spark, "results_stream_ingest"))
    return out.select("uuid", "cluster_name", "node_name", "test_name", "timestamp", "error", "run_uuid")
