"""Near-duplicate groups by SimHash fingerprints.

A fingerprint holds, bit by bit, the majority vote of the hashes of a text's
word shingles.  Texts that share most shingles differ in few bits.  To find
fingerprints within ``max_bits`` of each other without comparing all pairs, the
64 bits are cut into ``blocks``; two close fingerprints agree in at least
``blocks - max_bits`` of them, so every choice of that many blocks gives a key on
which they meet.  Members of a key are then verified by their bit distance.

More blocks make longer keys and therefore fewer chance meetings in a larger
corpus, at the price of more keys per fingerprint: 6 blocks give 20 keys of
about 32 bits, 8 blocks give 56 keys of 40 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.rows import map_texts
from fleetlens.session import stage

HASH_SEED = 42
#: Hashes whose bits are counted at a time, so that a very long text needs little memory.
_STEP = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the ``shingle``-word shingles of a text, as a signed 64-bit number; 0 without words.

    ASCII letters are lower-cased and words are split at ASCII white space.  A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, _STEP):
        parts = [words[start + i : min(start + _STEP, n) + i] for i in range(shingle)] if n > 1 else []
        shingles = map(b" ".join, zip(*parts)) if parts else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) of every row; a null text has fingerprint 0."""
    compute = lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]]
    return map_texts(docs, compute, "fingerprint bigint").select("doc.doc_id", "fingerprint")


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Bit masks of every choice of ``blocks - max_bits`` blocks, as signed 64-bit numbers."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected by distances up to ``max_bits``: fewer than there are values.

    Values found close to one already reached leave the search, so a dense
    group costs about one comparison per member.
    """
    rest = np.unique(values)
    while rest.size > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            x = reached.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= max_bits  # of signed numbers it would count the absolute value
            if near.any():
                found = rest[near]
                yield from ((int(x), int(y)) for y in found)
                reached.extend(found)
                rest = rest[~near]


def close_links(distinct: DataFrame, max_bits: int = 3, blocks: int = 6, cell: int = 8192) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` of each other into their groups.

    ``distinct`` has one column ``fingerprint``.  A key shared by more than
    ``cell`` fingerprints is cut into parts, and each pair of parts is compared
    in a task of its own, so no task holds more than about two parts.
    """
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in block_masks(blocks, max_bits)])
    keys = distinct.select("fingerprint", F.posexplode(masks).alias("choice", "key"))
    shared = keys.groupBy("choice", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / cell).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda j: F.struct(F.least(own, j), F.greatest(own, j)))
    members = (
        keys.join(shared, ["choice", "key"])
        .select("choice", "key", "fingerprint", F.explode(cells).alias("cell"))
        .groupBy("choice", "key", "cell")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            found = [x for a, b in zip(offsets, offsets[1:]) for x in spanning_links(values[a:b], max_bits)]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return members.mapInArrow(verify, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints differing in at most ``max_bits`` bits.  Equal texts
    are collapsed to one fingerprint before any comparison.  Texts without
    words (null, empty, white space) have fingerprint 0 and are linked like any
    other.  Repeated rows give repeated result rows; a null doc_id keeps its row
    and never names a group unless the group has no other id.
    """
    marked = stage(fingerprints(docs, shingle), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_links(first.select("fingerprint"), max_bits, blocks))
    rooted = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest doc_id stays.

    Rows repeated under one doc_id with one fingerprint stay once; different texts under one
    doc_id are judged each by its own group.  Rows without a doc_id stay, as no group can name them.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    named = F.col("doc_id") == F.col("component_id")
    counted = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.count_if(named).alias("n_named"))
    ids = stage(counted, "document-groups")
    # a table of its own: usually few rows, which are then broadcast, so the texts are not shuffled
    gone = stage(ids.where("n_named = 0").select("doc_id"), "near-duplicates")
    kept = docs.join(gone, "doc_id", "left_anti")
    repeated = ids.where("n > 1 and n_named > 0")
    if repeated.isEmpty():  # no id stands for several rows, so the ids alone decide
        return kept.select(docs.columns)
    compute = lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]]
    marked = map_texts(kept.join(repeated, "doc_id", "left_semi"), compute, "fingerprint bigint", None)
    own = groups.where(named).select(F.col("doc_id").alias("id"), F.col("fingerprint").alias("print"))
    once = marked.join(own, (F.col("doc.doc_id") == F.col("id")) & (F.col("fingerprint") == F.col("print")), "left_semi")
    once = once.select("doc.*").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
