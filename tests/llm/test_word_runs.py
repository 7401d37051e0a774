"""Repetitive stretches against a search that tries every start and period."""

import random
import re
from fractions import Fraction

import pytest

from fleetlens.llm.word_runs import find_word_runs


def all_runs(words, min_words, min_repeats):
    """Tries every period and start."""
    found, n = {}, len(words)
    for q in range(1, n // min_repeats + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(min_words, min_repeats * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapse(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(n=250, seed=11):
    rnd = random.Random(seed)
    texts = [None, "", " \n\t", "a", "a " * 6, "ab ab ab ab ab", "x " * 40_000, "Ü ß  Ü ß\nÜ ß Ü\x0bß", "a\u00a0a " * 7]
    for _ in range(n):
        words = []
        while len(words) < rnd.randint(0, 120):
            unit = rnd.choices("abc", k=rnd.randint(1, 9))
            words += (unit * 9)[: rnd.randint(1, 6 * len(unit))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (1, 3), (20, 5)])
def test_runs_match_a_search_of_all_periods(spark, min_words, min_repeats):
    texts = made_up_texts()
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, runs string, doc long").repartition(3)
    found = find_word_runs(docs, min_words, min_repeats).collect()
    assert sorted(r["doc"]["doc_id"] for r in found) == sorted([*range(len(texts)), 3])
    for r in found:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", texts[r["doc"]["doc_id"]] or "") if w]
        expected = all_runs(words, min_words, min_repeats) if len(words) < 1000 else [(0, 40_000, 1)]
        assert [tuple(x) for x in r["runs"]] == expected
        assert r["n_words"] == len(words) and r["collapsed"] == collapse(words, expected)
        best = max(expected, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        assert (r["strongest"] and tuple(r["strongest"])) == best


def test_no_texts(spark):
    assert find_word_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
