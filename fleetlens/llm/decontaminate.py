"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search over words.

The patterns are the word windows of all benchmark items.  A document is read
through a table that tells, for each block of two words, how far the next
possible end of a pattern is.  Most blocks occur in no pattern and let the
search skip almost a whole pattern length; where a pattern may end, the block
selects the few patterns that end in it, and these are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlens.llm.rows import as_doc, quoted
from fleetlens.session import stage

#: ASCII letters are lower-cased; other ASCII characters but digits separate words.
_FOLD = bytes(b if b >= 128 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
_BLOCK = 2


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


def item_windows(text: str | None, window: int) -> set[tuple[bytes, ...]]:
    """All runs of ``window`` words of an item; a shorter item is one run, one without words has none."""
    words = words_of(text)
    return {tuple(words[i : i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


class PatternSearch:
    """Finds every occurrence of word patterns that all have the same length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list]):
        self.length = len(next(iter(patterns)))
        self.block = min(_BLOCK, self.length)
        self.patterns = patterns
        self.far = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for p in patterns:
            for end in range(self.block, self.length + 1):
                key = p[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.far), self.length - end)
            self.endings[p[-self.block :]].append(p)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list]]:
        """Start and payload of each occurrence, by start."""
        end, n, block, length = self.length, len(words), self.block, self.length
        shift, far = self.shift.get, self.far
        while end <= n:
            key = tuple(words[end - block : end])
            skip = shift(key, far)
            if skip:
                end += skip
                continue
            here = tuple(words[end - length : end])
            for p in self.endings[key]:
                if p == here:
                    yield end - length, self.patterns[p]
            end += 1


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _pattern_blocks(items: DataFrame, item_id: str, window: int, size: int) -> Iterator[dict]:
    """The windows of all items with their items' ids, at most ``size`` (window, item) pairs at a time; at least one block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            pairs = [(b" ".join(w), i) for i, t in zip(ids, texts) for w in item_windows(t, window)]
            columns = [pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["window", "item"])

    named = items.select(F.col(quoted(item_id)).cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    windows = named.where("item is not null").mapInArrow(cut, "window binary, item string").distinct()
    rows = stage(windows, "benchmark-windows").toLocalIterator()
    first = True
    while (part := list(islice(rows, size))) or first:
        patterns: dict[tuple[bytes, ...], list] = defaultdict(list)
        for row in part:
            patterns[tuple(bytes(row["window"]).split(b" "))].append(row["item"])
        first = False
        yield dict(patterns)


def _search(state: DataFrame, patterns: dict) -> tuple[DataFrame, Broadcast]:
    """``state`` with the occurrences of ``patterns`` added to its spans and items, and the broadcast it reads them from."""
    by_length: dict[int, dict] = defaultdict(dict)
    for words, ids in patterns.items():
        by_length[len(words)][words] = ids
    shared = state.sparkSession.sparkContext.broadcast(dict(by_length))
    names, types = state.columns, [f.type for f in to_arrow_schema(state.schema)][2:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [PatternSearch(group) for group in shared.value.values()]
        for batch in batches:
            texts, _, spans, items = (c.to_pylist() for c in batch.columns[1:])
            counts = []
            for row, text in enumerate(texts):
                words = words_of(text)
                counts.append(len(words))
                found = [(start, start + s.length, ids) for s in searches for start, ids in s.find(words)]
                if found:
                    known = [(s["start"], s["end"]) for s in spans[row]]
                    spans[row] = [{"start": a, "end": b} for a, b in _merged(known + [f[:2] for f in found])]
                    items[row] = sorted({*items[row], *(i for f in found for i in f[2])})
            added = [pa.array(v, t) for v, t in zip((counts, spans, items), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *added], names=names)

    return state.mapInArrow(run, state.schema), shared


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    item_id: str = "item_id",
    carry: list[str] | None = None,
    block_rows: int = 200_000,
    blocks_at_once: int = 4,
) -> DataFrame:
    """Where documents repeat ``window`` or more consecutive words of a benchmark item.

    One row per document: struct ``doc`` (columns ``carry``, all for None),
    ``n_words``, ``spans`` (word positions inside matches, start inclusive, end
    exclusive, joined where they overlap or touch), ``items`` (sorted ids of the
    items found) and ``n_hit`` (words inside the spans).  An item shorter than a
    window matches as a whole.  Null texts have no words; items without an id or
    without words match nothing; an empty benchmark finds nothing.

    Patterns are sent to the executors in blocks of at most ``block_rows``
    (window, item) pairs, about 60 MB in Python.  A task searches for at most
    ``blocks_at_once`` blocks; for a larger benchmark the documents are written
    in between with what was found, and the blocks searched are released.
    """
    state = docs.select(
        as_doc(docs, carry),
        F.col("text").cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    held: list[Broadcast] = []
    for patterns in _pattern_blocks(items, item_id, window, block_rows):
        if len(held) == blocks_at_once:
            state = stage(state, "benchmark-passages")
            while held:
                held.pop().destroy()
        state, shared = _search(state, patterns)
        held.append(shared)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return state.drop("text").withColumn("n_hit", hit)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no ``window`` consecutive words with a benchmark item."""
    return find_benchmark_passages(docs, items, window).where("n_hit = 0").select("doc.*")
