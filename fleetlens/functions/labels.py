"""Label selectors ('k=v,k2' style) as column predicates over a label map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_selector(selector: str) -> list[tuple[str, str | None]]:
    """Terms of a selector: ('key', 'value') for key=value, ('key', None) for a bare key."""
    terms = []
    for raw in selector.split(","):
        term = raw.strip()
        if not term:
            continue
        if "=" in term:
            key, value = term.split("=", 1)
            terms.append((key.strip(), value.strip()))
        else:
            terms.append((term, None))
    return terms


def matches(selector: str, labels: str | Column = "labels") -> Column:
    """True when the label map satisfies every term; a NULL map matches nothing.

    ``key=value`` needs the label with exactly that value; a bare ``key``
    needs the label to be present with any value, the empty one included.
    Keys and values are case-sensitive.
    """
    m = F.col(labels) if isinstance(labels, str) else labels
    cond = m.isNotNull()
    for key, value in parse_selector(selector):
        if value is None:
            cond = cond & F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))
        else:
            cond = cond & F.coalesce(m.getItem(key) == F.lit(value), F.lit(False))
    return cond
