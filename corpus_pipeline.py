"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data folder); its result is written as Parquet and
read again as the next stage's ``docs``.  All but the last return the columns of ``documents``.

Null, empty and blank texts fail the quality rules and go in the first stage.  Rows repeated under one
doc_id with one text end as one row.  Empty tables give empty results.  Texts are read whole in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontaminate import drop_contaminated
from fleetlens.llm.line_runs import remove_repeated_runs
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality_rules import drop_low_quality
from fleetlens.llm.queries import table, vocabulary_file
from fleetlens.llm.simhash import drop_near_duplicates
from fleetlens.session import stage


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the current quality policy."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out later copies of passages of 50 or more words; a document left without text goes."""
    return remove_repeated_runs(docs, min_words=50, drop_emptied=True).withColumn("n_chars", F.length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"), window=10)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary_file(), capacity=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed training sequences of the ``documents`` in a data folder."""
    docs = table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
