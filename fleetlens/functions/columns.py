"""Small column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def nan_to_null(c: str | Column) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def first_number(text: str | Column, pattern: str, group: int = 1) -> Column:
    """The regex group of the first match read as a double; NULL on a miss or a non-number."""
    return F.regexp_extract(col_(text), pattern, group).try_cast("double")


def strict_json(text: str | Column) -> Column:
    """``text`` as a variant if it is exactly one JSON document, else NULL.

    The parser alone ignores whatever follows the first document.  Here the text
    is parsed as the first of two array elements, so anything after it shows.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), col_(text), F.lit(",7]")))
    alone = (F.try_variant_get(pair, "$[1]", "int") == 7) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100, or 0 when whole is 0 (NULL when either is NULL)."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.try_divide(part.cast("double"), whole) * 100.0)


def falsy_to_null(c: Column) -> Column:
    """NULL when the value is NULL or 0, for 'use the fallback when missing or zero' rules."""
    return F.when(c != 0, c)


_ISO = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?(?:Z|\+00:00)?$"


def _iso_core(text: str | Column) -> Column:
    s = F.trim(col_(text))
    core = F.regexp_replace(F.regexp_replace(s, r"(?:Z|\+00:00)$", ""), "T", " ")
    # date only -> midnight; HH:MM -> HH:MM:00
    core = F.when(F.length(core) == 10, F.concat(core, F.lit(" 00:00:00"))).otherwise(core)
    core = F.when(F.length(core) == 16, F.concat(core, F.lit(":00"))).otherwise(core)
    return F.when(s.rlike(_ISO), core)


def iso_to_utc(text: str | Column) -> Column:
    """Parse ISO-8601 text into a UTC instant.

    ``Z`` and ``+00:00`` mean UTC and text without an offset is taken as UTC;
    any other offset, an empty string or a non-ISO layout gives NULL.  The
    result does not depend on the session time zone.
    """
    return F.concat(_iso_core(text), F.lit("Z")).try_cast("timestamp")


def iso_to_naive(text: str | Column) -> Column:
    """Parse ISO-8601 text into a zone-less timestamp holding the stated UTC wall-clock time."""
    return _iso_core(text).try_cast("timestamp_ntz")


def wallclock_utc(text: Column) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss[.fff]' wall-clock text read as UTC."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def folder_value(file: Column, name: str) -> Column:
    """The value of the ``name=`` folder in a file's path; NULL without such a folder or with the writers' mark for NULL."""
    def unescape(c: Column) -> Column:
        return F.url_decode(F.regexp_replace(c, r"\+", "%2B"))

    # the reported file path is a URI, whose folder names carry the writer's own escaping
    value = unescape(unescape(F.regexp_extract(file, f"/{name}=([^/]+)/", 1)))
    return F.when(~value.isin("", "__HIVE_DEFAULT_PARTITION__"), value)
