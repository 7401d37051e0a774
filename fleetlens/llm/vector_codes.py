"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The entries of a part's codebook are kept in a geometric near-neighbour access tree (GNAT; Brin,
"Near Neighbor Search in Large Metric Spaces").  A node holds a few entries as split points; every
other entry belongs to its nearest split point, and the node stores, for each pair of split points,
the range of distances from the first one to the entries of the second.  A vector part that lies
too far outside such a range for anything nearer than the best entry so far skips that whole
subtree.  A subtree goes only if all of it is strictly farther, with ranges and distances rounded
outwards; what remains is compared by whole-number distances, so ties go to the lower number.

Codebooks are refined by k-means.  Only sums per entry leave the tasks, so what reaches
Spark's driver is the size of the codebooks, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.llm.rows import quoted
from fleetlens.llm.vectors import matrix, of_one_length, whole_vectors
from fleetlens.session import stage

_SPLITS = 6
#: Relative error allowed for when comparing distances computed as floating point numbers.
_SLACK = 2.0**-48


@dataclass
class Node:
    """Split points (numbers of entries), their distance ranges, and the subtree of each."""

    splits: np.ndarray
    nearest: np.ndarray  # [i, j]: at most the distance from split i to any entry of j
    farthest: np.ndarray  # [i, j]: at least that distance
    children: list[Node | None]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two whole-number matrices of equal shape, or one row."""
    return np.square(a - b).sum(axis=-1)


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node | None:
    """The tree over the rows of ``entries``; split points are chosen far from each other."""
    members = np.arange(len(entries)) if members is None else members
    if not len(members):
        return None
    splits = [0]
    apart = _distances(entries[members], entries[members[0]])
    while len(splits) < min(_SPLITS, len(members)):
        apart[splits] = -1
        splits.append(int(np.argmax(apart)))
        apart = np.minimum(apart, _distances(entries[members], entries[members[splits[-1]]]))
    squared = np.stack([_distances(entries[members], entries[members[s]]) for s in splits])
    owner = np.argmin(squared, axis=0)
    owner[splits] = np.arange(len(splits))
    length = np.sqrt(squared.astype(float))
    groups = [np.flatnonzero(owner == j) for j in range(len(splits))]
    nearest = np.stack([length[:, g].min(axis=1) for g in groups], axis=1) * (1 - _SLACK)
    farthest = np.stack([length[:, g].max(axis=1) for g in groups], axis=1) * (1 + _SLACK)
    children = [build_tree(entries, members[np.setdiff1d(g, splits)]) for g in groups]
    return Node(members[splits], nearest, farthest, children)


def nearest_entries(tree: Node, entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``points`` the number of its nearest entry (ties: the lowest) and the squared distance."""
    best = np.full(len(points), len(entries))
    error = np.full(len(points), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        alive = np.ones((len(node.splits), len(rows)), bool)
        for i, entry in enumerate(node.splits):
            at = np.flatnonzero(alive[i])
            asked = rows[at]
            squared = _distances(points[asked], entries[entry])
            won = (squared < error[asked]) | ((squared == error[asked]) & (entry < best[asked]))
            best[asked[won]], error[asked[won]] = entry, squared[won]
            distance, radius = np.sqrt(squared.astype(float)), np.sqrt(error[asked].astype(float))
            slack = (distance + radius) * _SLACK
            beyond = (node.nearest[i][:, None] > distance + radius + slack) | (node.farthest[i][:, None] < distance - radius - slack)
            alive[:, at] &= ~beyond
        for i, child in enumerate(node.children):
            if child is not None and alive[i].any():
                visit(child, rows[alive[i]])

    visit(tree, np.arange(len(points)))
    return best, error


class Codebooks:
    """One list of entries for each part of a vector: an array of parts, entries and components."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.trees = [build_tree(e) for e in entries]

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part position: that part of all vectors, the numbers of the nearest entries, squared distances."""
        width = self.entries.shape[2]
        for part, (tree, entries) in enumerate(zip(self.trees, self.entries)):
            points = vectors[:, part * width : (part + 1) * width]
            yield points, *nearest_entries(tree, entries, points)

    def digest(self) -> str:
        """SHA-256 of all components in order of part, entry and position, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with each entry moved to the floored mean of the vector parts nearest to it; unused ones stay."""
    parts, size, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            for part, (points, entry, _) in enumerate(books.assign(matrix(batch.column(0)))):
                np.add.at(total[part], entry, points)
                count[part] += np.bincount(entry, minlength=size)
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]
    moved = vectors.select("v").mapInArrow(sums, ", ".join(f"{c} bigint" for c in names))
    entries = books.entries.copy()
    for part, entry, n, *total in moved.groupBy("part", "entry").agg(*[F.sum(c) for c in names[2:]]).collect():
        entries[part, entry] = [t // n for t in total]
    return Codebooks(entries)


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> Codebooks | None:
    """Codebooks for a table ``id, v`` of equally long whole-number vectors; None without rows.

    They start from the vectors with the smallest ids and are refined ``rounds`` times on all rows.
    """
    first = [r["v"] for r in vectors.orderBy(F.col("id").asc_nulls_last(), "v").select("v").limit(entries).collect()]
    if not first:
        return None
    books = Codebooks(np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _refined(vectors, books)
    return books


def compress_vectors(rows: DataFrame, carry: dict[str, Column], parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256):
    """Codes of the vectors in column ``embedding`` and the codebooks they refer to.

    Returns a table and the ``Codebooks`` (None if no vector is left).  The table has the columns ``carry``, of which
    ``id`` orders the rows, ``code array<int>`` with the entry number of each part, and ``error bigint``, the squared
    distance between the vector and its coded form.  Components are rounded down to 1/``scale``.

    Rows with a null vector or one with a null, non-finite or huge component are left out (see
    ``whole_vectors``), and so are those whose length cannot be cut into ``parts`` or differs from that of the
    first vector that can.  Repeated rows each get a code, and each may start an entry.  With fewer vectors than
    ``entries``, the codebooks are shorter.
    """
    vectors = stage(of_one_length(whole_vectors(rows, scale, carry), parts), "whole-vectors")
    books = fit_codebooks(vectors, parts, entries, rounds)
    source = vectors.select(F.struct(*[quoted(c) for c in carry]).alias("row"), "v")
    result = StructType([source.schema["row"], *StructType.fromDDL("code array<int>, error bigint").fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(books.assign(matrix(batch.column(1))))
            codes = np.stack([entry for _, entry, _ in found], axis=1).astype(np.int32)
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * parts
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel()))
            errors = pa.array(sum(squared for _, _, squared in found), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, errors], names=result.names)

    return source.mapInArrow(encode, result).select("row.*", "code", "error"), books
