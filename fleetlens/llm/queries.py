"""Ready-made jobs over a folder of text tables; each takes (spark, data folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.decontaminate import find_benchmark_passages
from fleetlens.llm.html_text import extract_main_text
from fleetlens.llm.line_runs import remove_repeated_runs
from fleetlens.llm.norm_search import largest_products
from fleetlens.llm.packing import pack, token_pieces
from fleetlens.llm.personal_data import KINDS, find_personal_data, spans_of
from fleetlens.llm.quality_rules import mask_of, passes, rule_ledger
from fleetlens.llm.simhash import near_duplicates
from fleetlens.llm.site_quality import fit_text_classifier, score_quality
from fleetlens.llm.token_counts import count_tokens, read_vocabulary
from fleetlens.llm.vector_codes import compress_vectors
from fleetlens.llm.vectors import of_one_length, whole_vectors
from fleetlens.llm.word_runs import find_word_runs
from fleetlens.session import stage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest doc_id of its near-duplicate group."""
    found = near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = extract_main_text(table(spark, folder, "pages"), ["page_id", "url"])
    return found.select("doc.page_id", "doc.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the known formats, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"), ["doc_id"])
    counts = [F.size(spans_of("known", k)).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(_joined_spans(F.col("known")), 256).alias("base_sha256"), _joined_spans(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every token piece of the documents with its checksum and its place in sequences of 2048 tokens."""
    pieces = token_pieces(table(spark, folder, "documents"), vocabulary_file(), capacity=2048, carry=["doc_id"])
    return pack(pieces.select("doc.doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), 2048)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words it shares with benchmark items in runs of ten, and a digest of these items."""
    found = find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10, carry=["doc_id"])
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from its text, its source and the source's languages; ``kept`` from 0.5 on.

    A labelled document is good if its quality is 1 and it is not toxic.
    """
    docs = table(spark, folder, "documents")
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good")
    model = fit_text_classifier(docs, table(spark, folder, "labels").select("doc_id", good))
    scored = score_quality(docs, model, F.col("source"), F.col("lang"), ["doc_id", "source", "lang"])
    return scored.select("doc.*", "text_score", "prior", "score", (F.col("score") >= 0.5).alias("kept"))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 or more words that an earlier document or line already has."""
    docs = table(spark, folder, "documents")
    return remove_repeated_runs(docs, min_words=50).withColumn("n_chars", F.length("text").cast("bigint"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the current quality policy."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = F.col("failed").bitwiseAND(F.lit(mask_of("base"))) != 0
    ledger = rule_ledger(table(spark, folder, "documents"), ["doc_id"])
    return ledger.select("doc.doc_id", *measures, "failed", base_failed.alias("base_failed"), passes("v1").alias("kept"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    counted = count_tokens(table(spark, folder, "documents"), read_vocabulary(vocabulary_file()), ["doc_id"])
    return counted.select("doc.doc_id", "n_words", "n_tokens", "n_unknown")


def word_run_digests(docs: DataFrame) -> DataFrame:
    """Repetitive stretches of every document: their number, the strongest one, and digests of all and of the collapsed text."""
    found = find_word_runs(docs, min_words=6, min_repeats=4)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc.doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 entry numbers for every embedding, its error, the errors of its label, and a digest of the codebooks."""
    columns = {"id": F.col("vec_id"), "label": F.col("label")}
    coded, books = compress_vectors(table(spark, folder, "embeddings"), columns, parts=16, entries=64, rounds=2)
    coded = stage(coded, "vector-codes")
    totals = stage(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    found = coded.alias("c").join(totals.alias("t"), F.col("c.label").eqNullSafe(F.col("t.label")))
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    digest = F.lit(books.digest() if books else None).alias("codebooks_sha256")
    return found.select(F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error", digest)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = of_one_length(whole_vectors(table(spark, folder, "embeddings"), 1024, {"id": F.col("vec_id").cast("bigint")}))
    found = largest_products(vectors, F.col("id") % 100 == 0, k=10)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
