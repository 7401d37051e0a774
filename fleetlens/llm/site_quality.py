"""Document quality from the text and from the site it comes from.

A classifier trained on labelled documents gives each text a probability of
being good.  Sites and sections of sites get a posterior mean of these
probabilities: with few documents it stays near that of the level above (the
corpus for a site, the site for a section), with many it follows their own mean.
How strongly to shrink is estimated from the spread between groups (empirical
Bayes).  The document's own evidence and its section's prior are then combined.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.rows import as_doc, quoted
from fleetlens.session import stage


def fit_text_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, features: int = 1 << 16) -> PipelineModel | float:
    """Logistic regression on the words and punctuation marks of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``good`` (1 or 0).  The rows taken are those with the
    smallest hash of their doc_id, so that the choice is random but stable.

    If they are all good or all bad, there is nothing to learn: the result is 1.0 or 0.0, or 0.5 without any row.
    """
    chosen = labels.where("good is not null and doc_id is not null").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(chosen, "doc_id")
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\p{L}+|[^\p{L}\s]", gaps=False)
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True)
    model = LogisticRegression(labelCol="good", regParam=0.001, maxIter=40)
    train = stage(counts.transform(words.transform(rows)).select("features", F.col("good").cast("double")), "training-rows")
    least, most = train.agg(F.min("good"), F.max("good")).first()
    if least == most:
        return 0.5 if least is None else least
    return PipelineModel([words, counts, model.fit(train.coalesce(8))])


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, expected: Column) -> float:
    """Prior strength, in documents, from how much more the groups' means differ from ``expected`` than by chance.

    ``groups`` has ``n`` and ``s`` (sum of probabilities).  Moments of the beta-binomial model; at least 1.
    """
    chance = expected * (1 - expected)
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - expected, 2)).alias("spread"),
        F.sum(chance).alias("by_chance"),
        F.sum(F.col("n") * chance).alias("scale"),
    ).first()
    if not row["scale"]:
        return 1.0
    between = max((row["spread"] - row["by_chance"]) / row["scale"], 1e-4)
    return max(1.0, 1 / between - 1)


def site_priors(scored: DataFrame) -> tuple[DataFrame, float, float]:
    """Expected quality of each ``(site, section)`` before a document of it is read.

    ``scored`` has these columns and ``p``, the classifier's probability; null sites and
    sections form groups of their own.  Returns the sections with ``n``, ``s`` and
    ``site_mean`` (the posterior mean of their site), the corpus mean, and the strength
    with which sections are drawn to their site.
    """
    sections = stage(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("s")), "sections")
    total = sections.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    mean = total["s"] / total["n"] if total["n"] else 0.5
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    strength = _strength(sites, F.lit(mean))
    means = sites.select(F.col("site").alias("of"), ((F.col("s") + strength * mean) / (F.col("n") + strength)).alias("site_mean"))
    sections = sections.join(means, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    return sections, mean, _strength(sections, F.col("site_mean"))


def score_quality(
    docs: DataFrame, model: PipelineModel | float, site: Column, section: Column, carry: list[str] | None = None
) -> DataFrame:
    """Per document: struct ``doc`` (columns ``carry``, all for None), ``text_score``, ``prior`` and ``score`` from 0 to 1.

    ``prior`` is what the other documents of its section, its site and the corpus lead to
    expect; ``score`` combines it with the text's own evidence.  Null and empty texts are
    scored as texts without words.  ``model`` is a fitted classifier, or one probability for all texts.
    """
    rows = docs.select(
        as_doc(docs, carry), site.alias("site"), section.alias("section"), F.coalesce(F.col(quoted("text")).cast("string"), F.lit("")).alias("text")
    )
    if isinstance(model, float):
        judged, p = rows, F.lit(model)
    else:
        judged, p = model.transform(rows), vector_to_array("probability")[1]
    scored = stage(judged.select("doc", "site", "section", p.alias("p")), "text-scores")
    sections, mean, strength = site_priors(scored)
    others = (F.col("s") - F.col("p") + strength * F.col("site_mean")) / (F.col("n") - 1 + strength)
    joined = scored.alias("d").join(
        sections.alias("g"), F.col("d.site").eqNullSafe(F.col("g.site")) & F.col("d.section").eqNullSafe(F.col("g.section"))
    )
    odds = _logit(F.col("p")) + _logit(others) - _logit(F.lit(mean))
    return joined.select("doc", F.col("p").alias("text_score"), others.alias("prior"), (1 / (1 + F.exp(-odds))).alias("score"))
