"""Packing of tokenized documents into sequences of a fixed number of tokens.

Only the histogram of piece lengths matters for a good packing, and it has at
most ``capacity`` entries however large the corpus is.  Over it, the driver
solves the configuration linear program: which patterns (multisets of lengths
that fit one sequence) to use how often, so that all pieces are covered by as
few sequences as possible.  Multiplicative weights give each length a price; a
knapsack dynamic program finds the pattern of highest price; lengths that were
served lose weight.  The pattern counts are rounded down and what remains is
placed by best fit, again on the histogram.

The plan is then applied to the pieces by arithmetic: the n-th piece of a length
has a fixed sequence and offset.
"""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlens.llm.rows import as_doc, quoted
from fleetlens.session import stage

#: Split pattern of the byte-level BPE vocabulary.
BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks that the vocabulary holds as one token each, also where a text spells them out.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


#: Texts of a task that are held as tokens at a time.
_TEXTS_AT_ONCE = 500


def text_encoder(ranks: bytes, special_tokens: dict[str, int] = SPECIAL_TOKENS) -> tiktoken.Encoding:
    """Byte-level BPE encoder from the contents of a rank file and the ids of special tokens."""
    pairs = (line.split() for line in ranks.splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("bpe", pat_str=BPE_PATTERN, mergeable_ranks=table, special_tokens=special_tokens)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0, carry: list[str] | None = None) -> DataFrame:
    """Documents as token ids, each followed by ``end_id``, cut into pieces of at most ``capacity`` tokens.

    One row per piece: struct ``doc`` (columns ``carry``, all for None),
    ``piece`` (from 0), ``start`` (the document's tokens before it), ``length`` and
    ``token_ids`` (binary, little-endian unsigned 32-bit numbers).  Only documents
    longer than ``capacity`` are cut; their first piece takes the remainder, all
    others are full.  A null text is empty and gives one piece with only ``end_id``.
    Special tokens spelled out in a text get their own id.

    ``ranks_file`` is a tiktoken vocabulary file, read on the driver and sent to the executors.  Its fast encoder refuses some texts,
    such as a million blanks in a row.  These are encoded by the ``tokenizers`` library, from the file of the same
    name that ends in .json.  Texts are encoded whole, however long; repeated rows each give their pieces.
    """
    sc = docs.sparkSession.sparkContext
    with open(ranks_file, "rb") as f, open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as g:
        ranks, vocabulary = sc.broadcast(f.read()), sc.broadcast(g.read())
    source = docs.select(as_doc(docs, carry), F.col("text").cast("string").alias("text"))
    fields = "piece int, start bigint, length bigint, token_ids binary"
    result = StructType([StructField("doc", source.schema["doc"].dataType), *StructType.fromDDL(fields).fields])
    tail = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks.value)

        def encode(text: str) -> np.ndarray:
            try:
                return encoder.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                from tokenizers import Tokenizer  # rarely needed, so most tasks spare its memory

                return np.array(Tokenizer.from_str(vocabulary.value).encode(text, add_special_tokens=False).ids, "<u4")

        for batch in (b.slice(i, _TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), _TEXTS_AT_ONCE)):
            rows, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens = encode(text or "").tobytes() + tail
                n = len(tokens) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row), piece.append(k), start.append(a), length.append(b - a), ids.append(tokens[4 * a : 4 * b])
            columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), *columns], names=result.names)

    return source.mapInArrow(run, result)


def best_fills(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: for each room, the highest total price and the length to put in first (0: leave one token free).

    ``prices[i]`` is for length i + 1; 0 if unwanted.  Of equal choices the longest length wins.
    """
    lengths = np.flatnonzero(prices)[::-1] + 1
    worth = prices[lengths - 1]
    value, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        skip = np.searchsorted(-lengths, -room)
        value[room] = value[room - 1]
        if skip < lengths.size:
            total = worth[skip:] + value[room - lengths[skip:]]
            k = int(total.argmax())
            if total[k] > value[room]:
                value[room], first[room] = total[k], lengths[skip + k]
    return value, first


def fractional_patterns(counts: np.ndarray, capacity: int, rounds: int = 24, rate: float = 1.0, slack: float = 0.1) -> dict[tuple, float]:
    """Patterns, as sorted (length, times) pairs, with the frequencies at which they serve ``counts`` pieces per length.

    A length's price is its share of a sequence times its weight; the weight
    falls exponentially with the share of its pieces already served.  In each
    round, every length enters the best pattern that contains it; patterns
    within ``slack`` of the best price take half of what is left for them.
    """
    left = counts.astype(float)
    need = np.maximum(left, 1)
    sizes = np.arange(1, len(counts) + 1)
    used: dict[tuple, float] = defaultdict(float)
    for _ in range(rounds):
        weights = np.exp(-rate * (1 - left / need))
        prices = np.where(left > 1e-9, sizes / capacity * weights, 0)
        value, first = best_fills(prices, capacity)
        for n in np.flatnonzero(prices)[::-1] + 1:
            if prices[n - 1] + value[capacity - n] < (1 - slack) * value[capacity]:
                continue
            pattern, room = Counter([int(n)]), capacity - n
            while room > 0:
                pattern[int(first[room])] += 1
                room -= int(first[room]) or 1
            del pattern[0]
            times = min(left[m - 1] / k for m, k in pattern.items()) / 2
            if times > 0:
                used[tuple(sorted(pattern.items()))] += times
                for m, k in pattern.items():
                    left[m - 1] -= times * k
    return used


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Patterns with whole frequencies that place exactly ``counts[i]`` pieces of length i + 1."""
    left = counts.astype(np.int64).copy()
    plan = []
    for items, times in fractional_patterns(left, capacity).items():
        times = min([int(times), *(int(left[n - 1]) // k for n, k in items)])
        if times:
            plan.append((Counter(dict(items)), times))
            for n, k in items:
                left[n - 1] -= times * k
    while left.any():  # best fit: fill a sequence with the longest pieces that still fit, as often as the rest allows
        pattern, room = Counter(), capacity
        while room and (fit := np.flatnonzero(left[:room])).size:
            n = int(fit[-1]) + 1
            k = min(room // n, int(left[n - 1]))
            pattern[n] += k
            left[n - 1] -= k
            room -= n * k
        times = 1 + min(int(left[n - 1]) // k for n, k in pattern.items())
        for n, k in pattern.items():
            left[n - 1] -= (times - 1) * k
        plan.append((pattern, times))
    return plan


def _slots(plan: list[tuple[Counter, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and pattern: length, first rank, its pieces per sequence, first sequence, sequences, offset."""
    given: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for n, k in sorted(pattern.items(), reverse=True):
            rows.append((n, given[n], k, sequence, times, offset))
            given[n] += k * times
            offset += n * k
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (any table with ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Every piece gets a place; the pieces of a sequence lie behind one another
    from offset 0.  A length's pieces are numbered without bringing them
    together: within each task first, then by the counts of the tasks before it.
    Null, zero and too long lengths raise an error.
    """
    spark = pieces.sparkSession
    result = StructType([StructField("row", StructType(pieces.schema.fields)), *StructType.fromDDL("length bigint, part int, nth bigint").fields])
    source = pieces.select(as_doc(pieces, None).alias("row"), F.col("length").cast("bigint").alias("length"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(1)
            values = lengths.fill_null(0).to_numpy(zero_copy_only=False)
            if values.size and not (1 <= values.min() and values.max() <= capacity):
                raise ValueError(f"piece lengths must lie between 1 and {capacity}")
            order = np.argsort(values, kind="stable")
            ordered = values[order]
            nth = np.empty_like(values)
            nth[order] = np.arange(values.size) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(values, minlength=capacity + 1)
            columns = [batch.column(0), lengths, pa.array(np.full(values.size, part, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, names=result.names)

    numbered = stage(source.mapInArrow(number, result), "pieces")
    counts = numbered.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # written, so that its size is known and it is broadcast where it is small enough
    starts = stage(counts.select("length", "part", "n", before.alias("before")), "first-places")

    histogram = np.zeros(capacity, np.int64)
    for row in starts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        histogram[row["length"] - 1] = row["n"]
    by_length: dict[int, list] = defaultdict(list)
    for n, *slot in _slots(plan_patterns(histogram, capacity)):
        by_length[n].append(slot)
    slots = spark.sparkContext.broadcast({n: np.array(rows, np.int64).T for n, rows in by_length.items()})

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        for n, at in length.groupby(length).indices.items():
            first, each, sequence, _, offset = slots.value[n]
            ranks = rank.to_numpy()[at]
            k = np.searchsorted(first, ranks, "right") - 1
            nth, inside = np.divmod(ranks - first[k], each[k])
            out[at, 0], out[at, 1] = sequence[k] + nth, offset[k] + inside * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = numbered.join(starts.drop("n"), ["length", "part"]).select("row.*", place("length", F.col("before") + F.col("nth")).alias("at"))
    return placed.select(*[F.col(quoted(c)) for c in pieces.columns], "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048) -> DataFrame:
    """Packed training sequences: the pieces of all documents with their token ids, sequence and offset."""
    pieces = token_pieces(docs, ranks_file, capacity, carry=["doc_id"])
    return pack(pieces.select("doc.doc_id", "piece", "start", "length", "token_ids"), capacity)
