"""Exact search for the vectors with the largest inner products, by buckets of similar length.

Vectors are sorted by length into buckets of a bounded size (LEMP; Teflioudi et al., "LEMP: Fast
Retrieval of Large Entries in a Matrix Product").  A search starts in the bucket of the longest ones.
The k-th best product found there, divided by the lengths of the query and of a bucket's longest
vector, is the cosine that a vector of that bucket must reach: its local threshold.

* Above 1, no vector of the bucket can do so, and the query skips it and all shorter buckets.
* If the threshold is high, the query uses coordinates.  Two directions with a cosine of at least t cannot differ
  much in any coordinate, so only vectors in a narrow range of one coordinate remain.
* Otherwise it uses lengths: vectors from the longest on until they are too short.

Remaining vectors are verified by their whole products.  Thresholds rise as better results
appear.  Buckets and blocks of queries meet in tasks of bounded size, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.vectors import matrix
from fleetlens.session import stage

_UNKNOWN = np.iinfo(np.int64).min
#: Local thresholds from which coordinates are tried; below, their ranges cover nearly everything.
_COORDINATE_COSINE = 0.8
_FOCUS = 4
#: Allowance for rounding in the angles that bound a coordinate.
_MARGIN = 1e-6
#: Products computed at a time.
_TILE = 1 << 21


class Best:
    """The k best (score, id) of each query so far; the higher score wins, then the smaller id."""

    def __init__(self, k: int, score: np.ndarray, vec: np.ndarray):
        """``score`` and ``vec``: a result that is already known to be the k-th best or better, for each query."""
        self.k, self.score, self.vec = k, score.copy(), vec.copy()
        self.found = np.empty((3, 0), np.int64)  # query, id, score

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Takes over those of the given results that beat the k-th best."""
        better = (score > self.score[query]) | ((score == self.score[query]) & (ids < self.vec[query]))
        if not better.any():
            return
        rows = np.concatenate([self.found, np.stack([query, ids, score])[:, better]], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        rank = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(starts, append=rows.shape[1]))
        self.found = rows[:, rank < self.k]
        query, ids, score = rows[:, rank == self.k - 1]
        self.score[query], self.vec[query] = score, ids


class Bucket:
    """Vectors of similar length, longest first, with an order by each coordinate of their directions once it is used."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt(np.square(vectors.astype(float)).sum(axis=1))
        order = np.lexsort((ids, -length))
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self._orders: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def by_coordinate(self, c: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers sorted by coordinate ``c`` of the unit vectors, and the sorted coordinates."""
        if c not in self._orders:
            values = self.vectors[:, c] / np.maximum(self.length, 1)
            order = np.argsort(values)
            self._orders[c] = order, values[order]
        return self._orders[c]

    def near(self, direction: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that can have ``cosine`` or more with a unit vector, by the most selective of its largest coordinates."""
        rows, angle = None, np.arccos(cosine)
        for c in np.argsort(-np.abs(direction))[:_FOCUS]:
            own = np.arccos(np.clip(direction[c], -1, 1))
            low, high = np.cos(min(own + angle, np.pi)), np.cos(max(own - angle, 0))
            order, values = self.by_coordinate(c)
            a, b = np.searchsorted(values, [low - _MARGIN, high + _MARGIN])
            if rows is None or b - a < len(rows):
                rows = order[a:b]
        return rows


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Whole-number inner products; in floating point, which is much faster, where that is exact."""
    bound = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    kind = float if bound < 2**53 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def search_bucket(bucket: Bucket, ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Adds to ``best`` what the bucket holds for the queries, leaving out each query's own id."""
    size = np.sqrt(np.square(queries.astype(float)).sum(axis=1))
    waiting = np.arange(len(ids))
    start, step = 0, 4 * best.k

    def verify(query: np.ndarray, rows: np.ndarray) -> None:
        score = products(queries[query], bucket.vectors[rows])
        at, row = np.nonzero((score >= best.score[query][:, None]) & (ids[query][:, None] != bucket.ids[rows]))
        best.add(query[at], bucket.ids[rows][row], score[at, row])

    while start < len(bucket.ids) and len(waiting):
        score, longest = best.score[waiting].astype(float), bucket.length[start]
        with np.errstate(divide="ignore"):
            threshold = np.where(score > 0, score / np.maximum(size[waiting] * longest, 1e-9), -1.0) * (1 - 1e-12)
        narrow = (threshold >= _COORDINATE_COSINE) & (threshold <= 1)
        for query, cosine in zip(waiting[narrow], threshold[narrow]):
            rows = bucket.near(queries[query] / size[query], cosine)
            verify(np.array([query]), rows[rows >= start])
        waiting = waiting[threshold < _COORDINATE_COSINE]
        step = min(2 * step, max(1, _TILE // max(1, len(waiting))))
        if len(waiting):
            verify(waiting, np.arange(start, min(start + step, len(bucket.ids))))
        start += step


def _buckets(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` with their squared length and the number of their bucket; bucket 0 has the longest ones."""
    squared = F.aggregate("v", F.lit(0).cast("bigint"), lambda total, x: total + x.cast("bigint") * x)
    sized = vectors.withColumn("squared", squared)
    dealt = sized.repartitionByRange(max(1, -(-vectors.count() // rows)), F.col("squared").desc(), "id")
    return stage(dealt.withColumn("bucket", F.spark_partition_id()), "length-buckets")


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, bucket_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """The ``k`` largest inner products of each query with the other vectors: ``query, rank, id, score``.

    ``vectors`` has the columns ``id bigint`` and ``v array<int>`` of one length (see ``whole_vectors``); the rows for
    which ``is_query`` holds are the queries.  Every row with another id is a candidate.  Ties go to
    the smaller id, ranks start from 1, and a query has fewer results only if there are fewer candidates.

    Rows without an id take no part.  A repeated row is a candidate each time but one query.  The first search
    covers one bucket, each later one up to 16 times as many as all before, so that its thresholds
    are already high and few results per bucket are passed on.
    """
    buckets = _buckets(vectors.where("id is not null").select("id", "v"), bucket_rows)
    longest = stage(buckets.groupBy("bucket").agg(F.max("squared").alias("longest")), "bucket-lengths")
    last, = longest.agg(F.max("bucket")).first()
    asked = stage(buckets.where(is_query).groupBy("id").agg(F.min("v").alias("v"), F.min("squared").alias("squared")), "vector-queries")
    blocks = max(1, -(-asked.count() // query_rows))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        best = Best(k, queries["least"].to_numpy(), queries["least_id"].to_numpy())
        if len(rows) and len(queries):
            ids = queries["id"].to_numpy()
            search_bucket(Bucket(rows["id"].to_numpy(), matrix(rows["v"])), ids, matrix(queries["v"]), best)
            best.found[0] = ids[best.found[0]]
        return pa.table([pa.array(c) for c in best.found], names=["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    top = buckets.sparkSession.createDataFrame([], "query bigint, id bigint, score bigint, rank int")
    start, end = 0, 1
    while last is not None and start <= last:
        least = top.where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("score").alias("least"), F.col("id").alias("least_id"))
        known = asked.join(least, "id", "left").fillna({"least": _UNKNOWN, "least_id": 0})
        reachable = F.sqrt("squared") * F.sqrt("longest") * (1 + 1e-9) >= F.col("least")
        cells = known.withColumn("bucket", F.explode(F.sequence(F.lit(start), F.lit(min(end - 1, last))))).join(longest, "bucket").where(reachable)
        probes = buckets.where(F.col("bucket").between(start, end - 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        meeting = cells.groupBy("bucket", "block").cogroup(probes.groupBy("bucket", "block"))
        hits = meeting.applyInArrow(search, "query bigint, id bigint, score bigint").unionByName(top.drop("rank"))
        top = stage(hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "top-products")
        start, end = end, 16 * end
    return top.select("query", "rank", "id", "score")
