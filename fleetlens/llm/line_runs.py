"""Removal of passages that repeat across or within documents, at line level.

The corpus is read as sequences of line ids.  Prefix doubling sorts the suffixes
of these sequences: a suffix's rank by its first 2h lines follows from the
ranks, by h lines, of the suffix and of the one h lines later.  Suffixes with the
same first x lines form an interval of the suffix array with a longest common
prefix of at least x; its members are the copies of one run of lines.  The
first copy stays and later ones are deleted.

A run counts once it has ``min_words`` words.  Every longer repeated run is the
union of the shortest runs with that many words that start or end at its lines,
so doubling stops at that size however long the copied documents are, and
suffixes whose lines do not repeat leave it at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetlens.llm.rows import bound, quoted
from fleetlens.session import stage

_PLACE = ["doc_id", "version"]


def _line_table(docs: DataFrame) -> DataFrame:
    """Lines with a word: document, position ``k`` among them, ``line_no``, words, words before it, 128-bit id."""
    source = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("version", F.xxhash64("text"))
    source = source.select("doc_id", "version", "text")
    fields = StructType.fromDDL("k int, line_no int, words bigint, before bigint, line binary").fields
    result = StructType([StructField("doc_id", source.schema["doc_id"].dataType), StructField("version", source.schema["version"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], ([], [], [], [], [])
            for row, text in enumerate(batch.column(2).to_pylist()):
                k = before = 0
                for number, line in enumerate((text or "").split("\n")):
                    if words := len(line.split()):
                        rows.append(row)
                        for values, v in zip(out, (k, number, words, before, xxhash.xxh128_digest(line.encode()))):
                            values.append(v)
                        k, before = k + 1, before + words
            at = pa.array(rows, pa.int32())
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, out, types)]
            yield pa.RecordBatch.from_arrays(columns, names=result.names)

    return source.mapInArrow(run, result)


def _ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """The rows whose values of ``by`` occur more than once, with ``rank``: the place of these values in sorted order."""
    classes = rows.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").select(*by)
    names = stage(classes.orderBy(*by).withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return rows.join(names, by)


def _suffix_ranks(lines: DataFrame, min_words: int) -> DataFrame:
    """Ranks of the suffixes by their first 1, 2, 4, ... lines (``level`` 0, 1, 2, ...), where these lines repeat.

    A level leaves out runs that hold ``min_words`` words even without their
    first and without their last line: no shortest run contains them.
    """
    columns = [*_PLACE, "k", "line_no", "words", "before", "last_before", "last_words", "rank"]
    level = stage(_ranked(lines.withColumns({"last_before": F.col("before"), "last_words": F.col("words")}), ["line"]).select(columns), "suffixes")
    levels, size = [level.withColumn("level", F.lit(0))], 1
    while size < min_words and not level.isEmpty():
        later = Window.partitionBy(*_PLACE).orderBy("k").rangeBetween(size, size)
        following = F.first(F.struct("rank", "last_before", "last_words")).over(later)
        pairs = (
            level.withColumn("next", following)
            .where("next is not null")
            .withColumns({"next_rank": F.col("next.rank"), "last_before": F.col("next.last_before"), "last_words": F.col("next.last_words")})
            .where(f"least(last_before - before, last_before + last_words - before - words) < {int(min_words)}")
            .withColumnRenamed("rank", "own_rank")
        )
        level = stage(_ranked(pairs, ["own_rank", "next_rank"]).select(columns), "suffixes")
        levels.append(level.withColumn("level", F.lit(len(levels))))
        size *= 2
    return reduce(DataFrame.union, levels)


def shortest_runs(lines: list[dict], min_words: int) -> set[tuple[int, int, int, int]]:
    """Runs of repeated lines of one document that just reach ``min_words`` words, from each first and to each last line.

    ``lines`` holds the suffix ranks by k and level.  A run is (first k, number of
    lines x, rank of its first 2^t lines, rank of its last 2^t lines) with the largest 2^t up to x.
    """
    ranks = {(s["k"], s["level"]): s["rank"] for s in lines}
    before = {s["k"]: s["before"] for s in lines if s["level"] == 0}
    after = {s["k"]: s["before"] + s["words"] for s in lines if s["level"] == 0}
    bounds = set()
    start = end = 0
    for k in sorted(before):
        if k - 1 not in before:
            start = end = k
        while end in before and after[end] - before[k] < min_words:
            end += 1
        if end in before:
            bounds.add((k, end))
        while start < k and after[k] - before[start + 1] >= min_words:
            start += 1
        if after[k] - before[start] >= min_words:
            bounds.add((start, k))
    runs = set()
    for k, end in bounds:
        x = end - k + 1
        t = x.bit_length() - 1
        a, b = ranks.get((k, t)), ranks.get((end + 1 - (1 << t), t))
        if a is not None and b is not None:
            runs.add((k, x, a, b))
    return runs


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines to delete: ``doc_id, version, removed`` (sorted 0-based line numbers) for each document that has any.

    ``version`` is the XXH64 of the text, which tells apart texts under one
    doc_id.  Copies are ordered by doc_id, version and position; the first one stays.
    A copy that overlaps the first one in the same document loses only the lines after it.
    """
    suffixes = _suffix_ranks(stage(_line_table(docs), "lines"), min_words)
    by_doc = suffixes.groupBy(*_PLACE).agg(F.collect_list(F.struct("k", "level", "rank", "before", "words", "line_no")).alias("suffixes"))

    @F.udf("array<struct<k:int,x:int,a:bigint,b:bigint>>", useArrow=True)
    def runs_of(suffixes: list) -> list:
        return [tuple(r) for r in sorted(shortest_runs(suffixes, min_words))]

    runs = stage(by_doc.select(*_PLACE, F.inline(runs_of("suffixes"))), "line-runs")
    position = F.struct(*_PLACE, "k")
    intervals = runs.groupBy("x", "a", "b").agg(F.min(position).alias("first"), F.max(position).alias("last")).where("not first <=> last")
    same = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.version") == F.col("version"))
    start = F.when(same, F.greatest(F.col("k"), F.col("first.k") + F.col("x"))).otherwise(F.col("k"))
    copies = runs.join(intervals, ["x", "a", "b"]).where(~position.eqNullSafe(F.col("first")))
    gone = copies.select(*_PLACE, F.explode(F.sequence(start, F.col("k") + F.col("x") - 1)).alias("k")).distinct()
    numbers = suffixes.where("level = 0").select("doc_id", "version", "k", "line_no")
    a, b = gone.alias("a"), numbers.alias("b")
    match = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*_PLACE, "k")])
    return a.join(b, match).select("b.*").groupBy(*_PLACE).agg(F.array_sort(F.collect_set("line_no")).alias("removed"))


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, drop_emptied: bool = False) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``; other columns stay as they are.

    With ``drop_emptied``, documents that lose all their lines with a word are left
    out.  Null texts stay null, and texts without repeated runs stay exactly as they are.
    Rows repeated under one doc_id count as one document and are treated alike.
    """
    runs = repeated_runs(docs, min_words).select(F.struct("doc_id", "version", "removed").alias("_gone"))
    own = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("_doc"))
    text = F.col("_doc.text").cast("string")
    joined = own.join(runs, F.col("_doc.doc_id").eqNullSafe(F.col("_gone.doc_id")) & (F.xxhash64(text) == F.col("_gone.version")), "left")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone.removed"))
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    joined = joined.withColumn("_text", F.when(F.col("_gone").isNull(), text).otherwise(bound(F.split(text, "\n"), rest)))
    if drop_emptied:
        joined = joined.where(F.col("_gone").isNull() | F.col("_text").rlike(r"\S"))
    return joined.select(*[F.col("_text").alias("text") if c == "text" else F.col("_doc." + quoted(c)) for c in docs.columns])
