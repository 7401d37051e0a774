"""Personal data in texts: fixed formats, and more found by bootstrapped context patterns.

E-mail addresses, IP addresses, payment cards and phone numbers are recognised by
their format.  They then serve as seeds: the words around them are patterns, and
other identifier-like strings that stand in the same surroundings are instances.
Patterns are scored by how well their known instances agree, instances by their
patterns, in turns.  Strings in the surroundings of a confident pattern are
reported as that kind although their own format is unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.rows import map_texts
from fleetlens.session import stage

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits, so the search need not try there.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]\S*")
_GROUP = r"\(?[0-9](?:[0-9()./–-]{0,30}[0-9])?\)?"
# Digit groups with one blank, or a dash or slash among blanks, between them, up to the end of a word.
_GROUPS = re.compile(rf"(?<![^\s=:(\[{{<|*#>\"']){_GROUP}(?:[ \u00a0\u202f](?:[/–-][ \u00a0\u202f])?{_GROUP})+(?=[.,;:!?)\]}}<>|*#$%&\"']*(?!\S))")
_EDGE = ".,;:!?()[]{}<>|*#$%&\"'"


def _luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def formatted_data(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of all personal data of a known format, by kind and start.

    Matches of one kind don't overlap; the leftmost comes first.  IP parts are at most 255,
    cards have 13 to 19 digits and a valid check digit, phones 9 to 15 digits.
    """
    found = []
    last = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def grouped_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Spans of numbers of 4 to 19 digits written in several groups, such as 030 123 45 67 or (212) 555-0100."""
    for m in _GROUPS.finditer(text):
        start, end = m.span()
        if m[0][0] == "(" and m[0].find(")") in (-1, len(m[0]) - 1):
            start += 1
        if m[0][-1] == ")" and "(" not in text[start:end]:
            end -= 1
        if 4 <= len(_digits(m[0])) <= 19:
            yield start, end


def unknown_identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of grouped numbers and of words with an @ or at least four digits that touch no known span.

    Words inside a grouped number are listed too, as the groups may be numbers of their own.
    """
    grouped = list(grouped_numbers(text))
    spans = list(grouped)
    i = 0
    for m in _MARKED.finditer(text):
        start, end = m.span()
        while start and not text[start - 1].isspace():
            start -= 1
        word = text[start:end]
        start += len(word) - len(word.lstrip(_EDGE))
        end -= len(word) - len(word.rstrip(_EDGE))
        while i < len(grouped) and grouped[i][1] < end:
            i += 1
        leads_in = i < len(grouped) and start < grouped[i][0] < end
        if end > start and not leads_in and ("@" in word or len(_digits(word)) >= 4):
            spans.append((start, end))
    taken = sorted((a, b) for _, a, b in known)
    i = 0
    for start, end in sorted(set(spans)):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if not (i < len(taken) and taken[i][0] < end):
            yield start, end


def patterns_of(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: the two words before it, and the words on either side."""
    clean = lambda words: [w.strip(_EDGE + "=").lower() or w for w in words]
    before, after = clean(text[max(0, start - 80) : start].split()[-2:]), clean(text[end : end + 40].split()[:1])
    out = [" ".join(before) + " _"] if len(before) == 2 else []
    return out + [f"{before[-1]} _ {after[0]}"] if before and after else out


def _scan(text: str | None) -> tuple[list, list]:
    text = text or ""
    known = formatted_data(text)
    spans = [*known, *((None, a, b) for a, b in unknown_identifiers(text, known))]
    context = [
        {"pattern": p, "value": xxhash.xxh3_64_intdigest(text[a:b]) - (1 << 63), "kind": kind, "start": a, "end": b}
        for kind, a, b in spans
        for p in patterns_of(text, a, b)
    ]
    return [{"kind": k, "start": a, "end": b} for k, a, b in known], context


def confident_patterns(context: DataFrame, min_known: int = 5, min_score: float = 0.8, doubt: float = 0.25) -> DataFrame:
    """``pattern, kind, score`` of the patterns whose instances are mostly of one kind.

    ``context`` links patterns to values (``pattern, value, kind``; kind null if unknown).
    A pattern's score for a kind is the share of its distinct values that speak for it among
    those that speak for any kind; at least ``min_known`` must speak for it.  Known values count 1,
    unknown ones by the patterns they stand in, as independent evidence.  The rest of the
    unknown values counts against the pattern by ``doubt`` times its logarithm only, so a source with
    many identifiers of an unknown format doesn't outvote the known ones.
    Scores only ever rise, and are computed until none of them does by a hundredth.
    """
    links = stage(context.select("pattern", "value", "kind").distinct(), "pattern-links")
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n"), F.count("kind").alias("known")).where(F.col("n") >= min_known)
    seeds = links.where("kind is not null").select("value", "kind").distinct().withColumn("s", F.lit(1.0)).withColumn("seed", F.lit(1))
    edges = links.select("pattern", "value").distinct()
    scores, before = seeds, None
    while True:
        sums = [F.sum("s").alias("s"), F.count("*").alias("k"), F.sum("seed").alias("own")]
        scored = edges.join(scores, "value").groupBy("pattern", "kind").agg(*sums).where(F.col("k") >= min_known).join(sizes, "pattern")
        others = F.greatest(F.lit(0), F.col("known") - F.col("own"))
        unsettled = F.greatest(F.lit(0.0), F.col("n") - others - F.col("s"))
        score = F.col("s") / (F.col("s") + others + doubt * F.log1p(unsettled))
        confident = stage(scored.select("pattern", "kind", score.alias("score")).where(F.col("score") >= min_score), "patterns")
        reached = confident.agg(F.sum(F.floor(F.col("score") * 100))).first()[0]
        if reached in (None, before):
            return confident
        before = reached
        wrong = F.exp(F.sum(F.log1p(-F.least("score", F.lit(0.999)))))
        unknown = links.where("kind is null").select("pattern", "value").join(confident, "pattern")
        scores = seeds.union(unknown.groupBy("value", "kind").agg((1 - wrong).alias("s"), F.lit(0).alias("seed")))


def spans_of(spans: str, kind: str) -> Column:
    """The spans of one kind in a column of spans."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_personal_data(docs: DataFrame, carry: list[str] | None = None, min_known: int = 5, min_score: float = 0.8) -> DataFrame:
    """Per document: struct ``doc`` (columns ``carry``, all for None), ``known`` and ``spans``.

    ``known`` holds the spans of known formats by kind and start; ``spans`` holds these
    and the ones found by context, in the same order.  Positions are code points, end exclusive.
    Null and empty texts have no spans.  See ``confident_patterns`` for the limits.
    """
    schema = f"known {SPANS}, context array<struct<pattern:string,value:bigint,kind:string,start:int,end:int>>"
    compute = lambda: lambda texts: list(zip(*map(_scan, texts))) if texts else ([], [])
    scanned = map_texts(docs, compute, schema, carry).withColumn("row", F.monotonically_increasing_id())
    scanned = stage(scanned, "personal-data")
    context = scanned.select("row", F.inline("context"))
    patterns = confident_patterns(context, min_known, min_score)
    best = context.where("kind is null").drop("kind").join(patterns, "pattern").groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    # of a grouped number and a group inside it, the whole number counts
    before = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    best = best.withColumn("reach", F.max("end").over(before)).where("reach is null or reach < end")
    found = best.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))
    both = F.concat("known", F.coalesce("found", F.expr(f"cast(array() as {SPANS})")))
    by_kind = F.flatten(F.array(*[F.array_sort(spans_of("both", kind)) for kind in KINDS]))
    return scanned.join(found, "row", "left").withColumn("both", both).select("doc", "known", by_kind.alias("spans"))
