"""Rule-based document quality with a ledger of failed rules.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; policies (named sets of rules) are then applied to
the bits alone, so a changed policy or an ablation never reads a text again.
Everything runs in built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.rows import as_doc, bound, quoted

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Rules in bit order: name and the condition under which a document fails.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > 2 * m["n_words"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "shouting": lambda m: 2 * m["n_upper"] > m["word_chars"],
}

#: Versioned policies: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def mask_of(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in ``words``."""
    last = F.size(words) - 3
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def count(ordered: Column) -> Column:
        same = lambda i, j: (j >= 0) & (j <= last) & (F.get(ordered, i)["h"] == F.get(ordered, j)["h"])
        twice = F.filter(ordered, lambda _, i: same(i, i - 1) | same(i, i + 1))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        step = lambda acc, i: F.struct((i + 3).alias("end"), (acc["n"] + i + 3 - F.greatest(acc["end"], i)).alias("n"))
        return F.aggregate(starts, zero, step)["n"]

    def placed(h: Column) -> Column:
        pairs = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bound(F.sort_array(pairs), count))

    return F.when(last < 1, 0).otherwise(bound(hashes, placed))


def measurements(text: Column) -> Column:
    """Struct of the counts that the rules use; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def measure(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        number = lambda value, name: value.cast("bigint").alias(name)
        return F.struct(
            number(F.size(words), "n_words"),
            number(F.length(F.array_join(words, "")), "word_chars"),
            number(F.regexp_count(text, F.lit(SYMBOLS)), "n_symbols"),
            number(F.regexp_count(text, F.lit(r"\p{Lu}")), "n_upper"),
            number(_repeated_words(words), "n_repeat_words"),
            bound(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))).alias("lines"),
        )

    return bound(F.array_remove(F.split(text, WORD_GAP), ""), measure)


def rule_ledger(docs: DataFrame, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """One row per document: struct ``doc`` (columns ``carry``, all for None), the measurements and ``failed``.

    ``failed`` has one bit per rule of ``RULES``, in their order.  Null and
    empty texts have no words and fail ``few_words``.
    """
    measured = docs.select(as_doc(docs, carry), measurements(F.col(quoted(text))).alias("m"))
    lines = F.col("m.lines")
    flat = measured.select(
        "doc",
        *[f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_upper", "n_repeat_words")],
        lines["all"].cast("bigint").alias("n_lines"),
        (lines["all"] - lines["own"]).cast("bigint").alias("n_dup_lines"),
    )
    row = {c: F.col(c) for c in flat.columns}
    bits = [F.when(fails(row), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    return flat.withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def passes(policy: str = "v1") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(policy))) == 0


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only this rule rejects."""
    failed = F.col("failed").bitwiseAND(F.lit(mask_of(policy)))
    combined = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rules = [F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("bigint").alias("bit")) for r in POLICIES[policy]]
    return (
        combined.select("failed", "n", F.explode(F.array(*rules)).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def drop_low_quality(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with their columns unchanged."""
    return rule_ledger(docs).where(passes(policy)).select("doc.*")
