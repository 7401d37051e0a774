"""Removal of repeated line runs against a brute-force search, and site quality on held-out documents."""

import random

from pyspark.sql import functions as F

from fleetlens.llm.line_runs import remove_repeated_runs, repeated_runs
from fleetlens.llm.site_quality import fit_text_classifier, score_quality


def brute_force(docs, min_words):
    """Line numbers to delete per document, from all runs of lines of all documents."""
    lines = {d: [(n, x) for n, x in enumerate((t or "").split("\n")) if x.split()] for d, t in docs}
    first, gone = {}, {d: set() for d in lines}
    for d in sorted(lines):
        own = lines[d]
        for i in range(len(own)):
            words = 0
            for j in range(i, len(own)):
                words += len(own[j][1].split())
                if words < min_words:
                    continue
                run = tuple(x for _, x in own[i : j + 1])
                e, k = first.setdefault(run, (d, i))
                if (e, k) != (d, i):
                    start = max(i, k + len(run)) if e == d else i
                    gone[d] |= {own[m][0] for m in range(start, j + 1)}
    return {d: sorted(g) for d, g in gone.items() if g}


def test_removed_lines_match_brute_force(spark):
    rnd = random.Random(8)
    lines = [" ".join(f"w{i}" for _ in range(rnd.choice([1, 2, 5, 13]))) for i in range(9)] + ["", " "]
    docs = [(d, "\n".join(rnd.choices(lines, k=rnd.randint(0, 14)))) for d in range(50)]
    docs += [(50, docs[0][1]), (51, None), (52, "")]
    found = repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), 12).collect()
    assert {r["doc_id"]: r["removed"] for r in found} == brute_force(docs, 12)


def test_only_later_copies_go(spark):
    passage = "\n".join(" ".join(f"p{i}x{k}" for k in range(20)) for i in range(3))
    own = lambda d: " ".join(f"d{d}x{k}" for k in range(60))
    docs = [(1, f"{own(1)}\n{passage}", "x"), (2, f"{passage}\n{own(2)}", "y"), (3, passage, "z"), (4, None, "n"), (None, own(9), "o")]
    df = spark.createDataFrame(docs, "doc_id long, text string, removed string")
    kept = {r["doc_id"]: r["text"] for r in remove_repeated_runs(df).collect()}
    assert kept == {1: docs[0][1], 2: own(2), 3: "", 4: None, None: own(9)}
    assert {r["removed"] for r in remove_repeated_runs(df, drop_emptied=True).collect()} == {"x", "y", "n", "o"}


def test_quality_scores_of_held_out_documents(spark):
    rnd = random.Random(6)
    # made-up documents: bad ones hold one of a few telling words, and one site has mostly bad ones
    rows = []
    for i in range(600):
        bad = rnd.random() < (0.8 if i % 5 == 0 else 0.1)
        words = [f"w{rnd.randint(0, 300)}" for _ in range(40)] + ([rnd.choice(["spamword", "junkword"])] if bad else [])
        rows.append((i, " ".join(words), f"site{i % 5}", int(not bad)))
    rows += [(1000, None, None, None), (1001, "", "site0", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, site string, good int")
    model = fit_text_classifier(df.select("doc_id", "text"), df.where("doc_id % 2 = 0").select("doc_id", "good"))
    scored = score_quality(df, model, F.col("site"), F.lit("all")).select("doc.*", "prior", "score").toPandas()
    assert len(scored) == len(rows) and scored.score.between(0, 1).all()
    held = scored[(scored.doc_id % 2 == 1) & scored.good.notna()]
    assert ((held.score >= 0.5) == (held.good == 1)).mean() > 0.95
    assert scored[scored.site == "site0"].prior.mean() < scored[scored.site == "site1"].prior.mean() - 0.3


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    for good, expected in (([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0)):
        model = fit_text_classifier(docs, spark.createDataFrame(good, "doc_id long, good int"))
        scores = [r["score"] for r in score_quality(docs, model, F.lit("s"), F.lit("all")).collect()]
        assert model == expected and len(scores) == 2 and all(abs(x - expected) < 0.01 for x in scores)
    assert score_quality(docs.where("false"), 0.5, F.lit("s"), F.lit("all")).count() == 0
