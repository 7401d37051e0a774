"""Vector codes and product search against brute force over made-up vectors, odd ones included."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import norm_search, queries, vector_codes
from fleetlens.llm.vectors import of_one_length, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, v string, row string, code int"


def made_up_rows(n=700, dims=32, seed=4):
    """Vectors around a few centres and of very different lengths, with copies and odd ones."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    rows = []
    for i in range(n):
        size = rnd.choice([0.001, 0.5, 1, 1, 1, 4])
        v = [size * (x + rnd.gauss(0, rnd.choice([0.01, 0.6]))) for x in rnd.choice(centres)]
        rows.append([i, v, rnd.choice([None, 1, 2])])
    for i in range(100, 300):
        rows[i][1] = rows[i % 7][1]
    rows[200][1] = [0.0] * dims
    odd = [None, [], [None] * dims, [1.0] * (dims - 1) + [math.nan], [math.inf] + [1.0] * (dims - 1), [1.0] * 7, [1e30] * dims]
    rows += [[n + i, v, 1] for i, v in enumerate(odd)]
    return [(*r, "clash", "clash", 1) for r in rows]


def sound(rows, scale):
    """Whole-number vectors of all rows but the odd ones at the end."""
    return {r[0]: [math.floor(scale * x) for x in r[1]] for r in rows[:-7]}


def test_codes_match_plain_refinement(spark, scratch):
    rows = made_up_rows(310)
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{scratch}/embeddings.parquet")
    found = {r["vec_id"]: r for r in queries.vector_codes(spark, scratch).collect()}
    vectors = sound(rows, 256)
    ids = sorted(vectors)
    parts = np.array([vectors[i] for i in ids], dtype=object).reshape(len(ids), 16, -1)
    books = [[list(v[p]) for v in parts[:64]] for p in range(16)]
    nearest = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, entry)), number) for number, entry in enumerate(book))
    for turn in range(3):
        marks = [[nearest(v[p], books[p]) for p in range(16)] for v in parts]
        for p in range(16) if turn < 2 else ():
            for number in range(64):
                own = [v[p] for v, m in zip(parts, marks) if m[p][1] == number]
                if own:
                    books[p][number] = [sum(column) // len(own) for column in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels = dict((r[0], r[2]) for r in rows)
    errors = {i: sum(d for d, _ in m) for i, m in zip(ids, marks)}
    assert set(found) == set(ids)
    for i, m in zip(ids, marks):
        r = found[i]
        assert r["code"] == "".join(f"{number:02x}" for _, number in m) and r["error"] == errors[i]
        assert r["label_error"] == sum(e for j, e in errors.items() if labels[j] == labels[i])
        assert r["codebooks_sha256"] == digest


def test_tree_finds_the_nearest_entry_with_ties():
    rng = np.random.default_rng(3)
    for spread in (2, 30, 1 << 25):
        entries, points = rng.integers(-spread, spread, (64, 3)), rng.integers(-spread, spread, (2000, 3))
        squared = np.square(points[:, None] - entries).sum(axis=2)
        best, error = vector_codes.nearest_entries(vector_codes.build_tree(entries), entries, points)
        assert (best == squared.argmin(axis=1)).all() and (error == squared.min(axis=1)).all()


def largest(vectors, asked, k):
    scores = {q: sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k] for q in asked}
    return {(q, rank, i, -s) for q, found in scores.items() for rank, (s, i) in enumerate(found, 1)}


@pytest.mark.parametrize("bucket_rows, query_rows, k", [(30, 20, 10), (5000, 5000, 10), (5, 50, 3)])
def test_largest_products_match_brute_force(spark, bucket_rows, query_rows, k):
    rows = made_up_rows()
    table = spark.createDataFrame([*rows, (None, [9.0] * 32, 1, "", "", 1)], SCHEMA)
    vectors = of_one_length(whole_vectors(table, 1024, {"id": F.col("vec_id")}))
    found = norm_search.largest_products(vectors, F.col("id") % 10 == 0, k, bucket_rows, query_rows).collect()
    whole = sound(rows, 1024)
    assert len(found) == len(set(found)) and set(map(tuple, found)) == largest(whole, [i for i in whole if i % 10 == 0], k)


def test_few_or_no_vectors(spark, scratch):
    for name, rows in {"none": [], "one": [(100, [1.0] * 16, 1)], "few": [(i, [1.0 * i] * 16, None) for i in range(99, 103)]}.items():
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert queries.vector_codes(spark, f"{scratch}/{name}").count() == len(rows)
        assert queries.nearest_embeddings(spark, f"{scratch}/{name}").count() == (3 if name == "few" else 0)
