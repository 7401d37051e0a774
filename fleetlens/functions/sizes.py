"""Size strings such as '4k', '32m', ' 16K ', '64KiB' to bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit suffixes (upper-cased) and their 1024-based multipliers; no suffix means bytes.
SIZE_UNITS = {
    "": 1,
    "K": 1024, "KB": 1024, "KIB": 1024,
    "M": 1024**2, "MB": 1024**2, "MIB": 1024**2,
    "G": 1024**3, "GB": 1024**3, "GIB": 1024**3,
    "T": 1024**4, "TB": 1024**4, "TIB": 1024**4,
}


def size_bytes(text: Column) -> Column:
    """Bytes of a size string: trimmed, case-blind, truncated; empty is 0, unparsable is NULL."""
    s = F.upper(F.trim(text))
    pattern = r"^(\d+(?:\.\d+)?)\s*([A-Z]*)$"
    number = F.regexp_extract(s, pattern, 1).try_cast("double")
    unit_map = F.create_map(*[x for k, v in SIZE_UNITS.items() for x in (F.lit(k), F.lit(float(v)))])
    unit = F.element_at(unit_map, F.regexp_extract(s, pattern, 2))
    parsed = F.when(s.rlike(pattern), F.floor(number * unit))
    return F.when(s == "", F.lit(0).cast("bigint")).otherwise(parsed.cast("bigint"))
