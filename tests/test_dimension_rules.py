"""Node hardware, cluster identity, size strings and implied throughput."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.columns import iso_to_naive, iso_to_utc
from fleetlens.functions.sizes import size_bytes

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_size_strings(spark):
    df = spark.createDataFrame([("4k",), ("32m",), ("8000",), ("",), (" 16K ",), ("64KiB",), ("1.5g",), ("x1",)], "s string")
    got = [r[0] for r in df.select(size_bytes(F.col("s"))).collect()]
    assert got == [4096, 33554432, 8000, 0, 16384, 65536, 1610612736, None]


def test_iso_parsing(spark):
    df = spark.createDataFrame([("2026-03-22T13:20:23Z",), ("2026-03-22T13:20:23+00:00",), ("2026-03-22 13:20:23",),
                                ("2026-03-22T13:20:23.5",), ("05/01/2026 01:52",), ("",), (None,),
                                ("2026-03-22T13:20:23+02:00",)], "s string")
    got = df.select(iso_to_utc("s").alias("u"), iso_to_naive("s").alias("n")).collect()
    want = dt.datetime(2026, 3, 22, 13, 20, 23)
    assert [r.n for r in got[:3]] == [want] * 3
    assert got[3].n == want + dt.timedelta(milliseconds=500)
    assert all(r.u is None and r.n is None for r in got[4:])
