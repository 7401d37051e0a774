"""Helpers that order rows within a key without sorting a whole key in one task."""

import random

from pyspark.sql import functions as F
from fleetlens.operators.common import running_max


def test_running_max_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in ["hot", "cold", "empty"]:
        n = 200 if key == "hot" else 9
        for pos in rng.sample(range(1000), n):
            marked = key != "empty" and rng.random() < 0.05
            rows.append((key, pos, pos if marked else None))
    df = spark.createDataFrame(rows, "k string, pos int, v int")
    for span in (1, 3, 64, 4096):
        got = {(r.k, r.pos): r.best for r in running_max(df, ["k"], "pos", F.col("v"), "best", span).collect()}
        want = {}
        for k, pos, _ in rows:
            seen = [v for kk, p, v in rows if kk == k and p <= pos and v is not None]
            want[(k, pos)] = max(seen) if seen else None
        assert got == want, span
