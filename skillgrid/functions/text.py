"""Text cleaning of raw posting fields.

Cleaning, in order: decode HTML character references once; replace every
``<...>`` tag with a space; turn no-break spaces into spaces; collapse runs of
white space into one space; trim; empty becomes null.  Decoding comes first,
so escaped tags (``&lt;b&gt;``) vanish too.

Spark has no HTML entity decoder (the HTML5 table has over two thousand
names), so values with any but the most common references are cleaned by a
small Arrow-batched pandas UDF around the standard library's ``html.unescape``.
All other values, such as links with an ``&`` between their parameters, are
cleaned by native column expressions and never leave the JVM.

The UDF is declared non-deterministic on purpose: it is an optimisation
barrier, so the optimizer does not push filters on cleaned fields below it
and re-evaluate the cleaning inside every predicate that uses it.
"""

from __future__ import annotations

import html
import html.entities
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python's Unicode white space.  A class of plain ranges is searched faster than Java's (?U)\s.
_SPACE = r"[\t-\r\x1c- \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# Runs of white space that aren't one plain space already.
WHITESPACE_RUN = rf"{_SPACE}(?:(?<! )|{_SPACE}){_SPACE}*+"
# Characters outside the large ranges that hold no white space but the plain space; few texts have one.
MAYBE_SPACE = r"[^ -~\xa1-\u167f\u2010-\u2027\u3001-\x{10ffff}]"
TAG = r"<[^>]+>"

# References that are decoded by plain replacement; '&amp;' comes last, so that nothing is decoded twice.
COMMON_REFERENCES = {
    "&nbsp;": "\xa0", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&#39;": "'", "&amp;": "&",
}
# An '&' that starts any other reference.  Some names need no ';', and stand for a character even if letters follow.
_BARE_NAMES = "|".join(sorted(name for name in html.entities.html5 if not name.endswith(";")))
OTHER_REFERENCE = rf"&(?!(?:{'|'.join(r[1:] for r in COMMON_REFERENCES)}))(?:#|[A-Za-z][A-Za-z0-9]{{0,31}};|{_BARE_NAMES})"

_PY_TAG = re.compile(TAG)
_PY_SPACE = re.compile(r"\s+")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row however often ``use`` mentions it.

    Spark copies an expression to every place that mentions it, and computes
    it anew in the branches of a condition.  The variable of a lambda is a value.
    """
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def clean_python(value: str | None) -> str | None:
    """Python cleaning of one value (used for values that contain entities)."""
    if value is None:
        return None
    text = _PY_TAG.sub(" ", html.unescape(value)).replace("\xa0", " ")
    text = _PY_SPACE.sub(" ", text).strip()
    return text or None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _clean_items_py(values: pd.Series) -> pd.Series:
    def clean(items):
        if items is None:
            return None
        return [clean_python(v) or "" if isinstance(v, str) else None for v in items]

    return values.map(clean)


_clean_items_udf = _clean_items_py.asNondeterministic()


def _decode_common(value: Column) -> Column:
    for reference, character in COMMON_REFERENCES.items():
        value = F.replace(value, F.lit(reference), F.lit(character))
    return value


def _clean_decoded(values: Column) -> Column:
    """The cleaning steps other than entity decoding, as native expressions.

    Each step is a pass of its own over the array, so that no value is computed twice.
    """
    no_tags = F.transform(values, lambda v: F.when(v.contains("<"), F.regexp_replace(v, F.lit(TAG), F.lit(" "))).otherwise(v))
    # Looking for these characters is faster than looking for white space.
    collapsed = F.transform(no_tags, lambda v: F.when(
        v.contains("  ") | v.rlike(MAYBE_SPACE), F.regexp_replace(v, F.lit(WHITESPACE_RUN), F.lit(" "))
    ).otherwise(v))
    return F.transform(collapsed, lambda v: F.when(F.trim(v) != "", F.trim(v)))


def clean_each(values: Column) -> Column:
    """Clean every item of an array<string> (null items stay null, items may clean to null)."""
    rare = F.transform(values, lambda v: F.when(v.contains("&") & v.rlike(OTHER_REFERENCE), v))
    # Rows with nothing to send send an empty list: runs of null lists are slow to pack.  Where zip_with finds no item, it takes null.
    shipped = once(rare, lambda items: F.when(F.exists(items, lambda v: v.isNotNull()), items).otherwise(F.array().cast("array<string>")))
    # Each mention of the UDF is a call, so its result is used once; cleaning a clean text again changes nothing.
    decoded = F.zip_with(values, _clean_items_udf(shipped), lambda v, x: F.coalesce(x, F.when(v.contains("&"), _decode_common(v)).otherwise(v)))
    return _clean_decoded(decoded)


def clean_items(values: Column) -> Column:
    """Clean every item of an array<string>, dropping items that clean to nothing."""
    return F.filter(clean_each(values), lambda v: v.isNotNull())


def clean_text(value: Column) -> Column:
    """Full cleaning of one string column."""
    return F.element_at(clean_each(F.array(value)), 1)
