"""What the whole pipeline keeps of a small made-up corpus."""

import os
import random

import numpy as np
import tokenizers

import corpus_pipeline

WORDS = "river stone window garden letter music winter bread paper silver market forest candle bridge summer table hammer ocean".split()


def made_up_text(seed, n=140):
    rnd = random.Random(seed)
    return " ".join(f"{rnd.choice(WORDS)}{rnd.choice(['', 's', 'ed'])}" + ("." if i % 11 == 10 else "") for i in range(n))


def test_pipeline_keeps_clean_documents_and_packs_their_whole_text(spark, scratch):
    clean = {i: made_up_text(i) for i in range(12)}
    item = made_up_text(99, 30)
    passage = made_up_text(98, 70)
    rows = [*clean.items(), (20, clean[3]), (21, None), (22, ""), (23, "too short"), (24, "same " * 300),
            (25, f"{made_up_text(50)} {item} {made_up_text(51)}"), (26, f"{made_up_text(60)}\n{passage}"), (27, f"{made_up_text(61)}\n{passage}")]
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in rows]
    spark.createDataFrame([*docs, docs[5]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).toPandas().sort_values(["doc_id", "piece"])
    expected = clean | {26: f"{made_up_text(60)}\n{passage}", 27: made_up_text(61)}
    assert set(pieces.doc_id) == set(expected)
    vocabulary = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids[-1] == 0 and vocabulary.decode(ids[:-1]) == expected[doc_id]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048


def test_pipeline_over_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
