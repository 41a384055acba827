"""Raw posting records: JSON payloads parsed as VARIANT and their alias fields resolved.

A feed row carries ``file_name``, ``row_no``, ``source_name``,
``collected_at`` and ``payload`` (one JSON record as text).  Payloads are
parsed once into a VARIANT; each logical field is then taken from the first
of its alias keys whose value is present, not JSON null, and not a string
that cleans to nothing.  A string winner is kept uncleaned, a non-string
(number, boolean, list) always wins and is kept as compact JSON text, so
``0`` is a value and an empty skills list hides later aliases.

Everything happens in one narrow projection per partition: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions import text as TX
from skillgrid.session import use_last_duplicate_key

# Alias keys of every logical field, in priority order.
FIELD_ALIASES = {
    "source_vacancy_id": ("source_vacancy_id", "vacancy_id", "id"),
    "title": ("title", "vacancy_title", "name"),
    "company_name": ("company_name", "company", "employer_name"),
    "description_text": ("description_text", "description", "body"),
    "role_hint": ("role", "role_name", "role_title"),
    "seniority_level": ("seniority_level", "seniority", "level"),
    "employment_type": ("employment_type", "employment"),
    "work_format": ("work_format", "format"),
    "city": ("city",),
    "country": ("country",),
    "location": ("location",),
    "vacancy_url": ("vacancy_url", "url", "source_url"),
    "published_at": ("published_at", "publication_time", "created_at"),
    "skills": ("skills", "key_skills", "skills_raw"),
    "salary_from": ("salary_from", "compensation_from"),
    "salary_to": ("salary_to", "compensation_to"),
    "currency_code": ("currency_code", "currency"),
    "gross_type": ("gross_type", "salary_type"),
    "salary_period": ("salary_period", "compensation_period"),
}
FIELDS = list(FIELD_ALIASES)
# Every alias key belongs to one field; the keys of a field stand together, in priority order.
_FIELD_OF_KEY = {key: field for field, aliases in FIELD_ALIASES.items() for key in aliases}
_KEYS = list(_FIELD_OF_KEY)

# Feed labels a file may be loaded under.
SOURCE_NAMES = ("hh_ru", "habr_career", "superjob", "manual")


def _stands_alone(text: Column) -> Column:
    """True if ``text`` parses as the only element of an array; text behind a stray ``]`` goes unnoticed."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()


def _is_key_value(text: Column) -> Column:
    """True if ``text`` parses as the value of a key; text behind a stray ``}`` goes unnoticed."""
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()


def is_one_json_value(text: Column) -> Column:
    """True if ``text`` is a single JSON value and nothing else.

    The parser stops after the first complete value.  Text behind it can't
    stay hidden both inside an array, where it must not be a second element,
    and as the value of a key.
    """
    return F.coalesce(_stands_alone(text) & _is_key_value(text), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True if ``text`` is one JSON object and nothing else.

    Only an object followed by ``]`` needs the second way of parsing.
    """
    return _is_object(text, _stands_alone(text))


def _is_object(text: Column, alone: Column) -> Column:
    whole = alone & F.when(text.rlike(r"\}[ \t\n\r]*\]"), _is_key_value(text)).otherwise(F.lit(True))
    return F.coalesce(text.rlike(r"^[ \t\n\r]*\{") & whole, F.lit(False))


_STRING_OR_NUMBER = r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d[0-9.eE+\-]*+)'


def _without_exponent(number: Column) -> Column:
    """``1.5e3`` as ``1500.0``, exactly; exponents beyond 400 stay."""
    whole, fraction = (F.regexp_extract(number, p, 1) for p in (r"^-?(\d+)", r"\.(\d+)"))
    power = F.regexp_extract(number, r"[eE]\+?(-?\d+)$", 1).try_cast("int")
    up, down = F.greatest(power, F.lit(0)), F.greatest(-power, F.lit(0))
    left = F.lpad(whole, F.greatest(down + 1, F.length(whole)), "0")
    right = F.rpad(fraction, F.greatest(up, F.length(fraction)), "0")
    point = F.length(left) - down
    integer = F.concat(F.substring(left, F.lit(1), point), F.substring(right, F.lit(1), up))
    rest = F.concat(F.substring(left, point + 1, down), F.substring(right, up + 1, F.length(right)), F.lit("0"))
    plain = F.concat(F.regexp_extract(number, "^-?", 0), F.regexp_replace(integer, r"^0+(?=\d)", ""), F.lit("."), rest)
    return F.when(F.abs(power) <= 400, plain).otherwise(F.lower(number))


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys and no white space, in which equal numbers of one type read alike.

    Numbers pass the parser as marked strings, as it would round long ones
    and turn ``1.0`` into ``1``.  They keep their digits; only exponents and
    zeros at the end of a fraction go.
    """
    return TX.once(text, _canonical)


def _canonical(text: Column) -> Column:
    marked = F.regexp_replace(text, _STRING_OR_NUMBER, "$1\x01$2\x01")
    marked = F.regexp_replace(F.replace(marked, F.lit("\x01\x01"), F.lit("")), "\x01([^\x01]+)\x01", r'"\\u0000$1"')
    sorted_text = F.to_json(F.try_parse_json(marked))
    numbers = F.regexp_replace(sorted_text, r'"\\u0000(-?\d[0-9.eE+\-]*)"', "\x01$1\x01")

    def without_exponents(plain: Column) -> Column:
        # Between two marks stands a number, so every second part is one.
        parts = F.transform(F.split(plain, "\x01"), lambda p, i: F.when((i % 2 == 1) & p.rlike("[eE]"), _without_exponent(p)).otherwise(p))
        return F.when(plain.rlike(r"\x01[-0-9.]+[eE]"), F.array_join(parts, "\x01")).otherwise(plain)

    plain = TX.once(numbers, without_exponents)
    plain = F.regexp_replace(plain, r"(\x01-?\d+\.\d+?)0+(?=[\x01eE])", "$1")
    return F.replace(plain, F.lit("\x01"), F.lit(""))


def parse_records(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``is_object`` (the payload is one JSON object and nothing else) and ``record``, its VARIANT.

    The payload is parsed once, as the only element of an array (see
    :func:`is_json_object`).  A random part, which changes nothing, keeps the
    optimizer from moving a condition on ``is_object`` below the parsing and
    repeating it there.
    """
    use_last_duplicate_key(feed.sparkSession)
    text = F.col(payload)
    listed = feed.withColumn("_listed", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    first = listed.withColumn("record", F.try_variant_get("_listed", "$[0]", "variant"))
    alone = F.col("record").isNotNull() & F.try_variant_get("_listed", "$[1]", "variant").isNull()
    return first.withColumn("is_object", _is_object(text, alone).cast("int") + F.rand(0) >= 1).drop("_listed")


def objects(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """Feed rows whose payload parses as a JSON object."""
    return parse_records(feed, payload).filter(F.col("is_object"))


def _alias_values() -> Column:
    """The values of all alias keys, taken from the record in one pass over it."""
    found = F.try_variant_get(F.col("record"), "$", f"struct<{', '.join(f'{key}: variant' for key in _KEYS)}>")
    return TX.once(found, lambda values: F.array(*[values[key] for key in _KEYS]))


def resolve_aliases(records: DataFrame) -> DataFrame:
    """Add struct ``f`` with, per field: ``<field>`` (winning text), ``c_<field>`` (it cleaned),
    ``s_<field>`` (winner is a JSON string); and ``skills_value``, the winning skills VARIANT.

    Expects ``record`` from :func:`parse_records`.  A record uses few of the
    alias keys, so the values that it does have are gathered in one short array,
    in the order of the keys, and cleaned by one array expression.  Each
    field then takes the first usable value of its own.  Keeping the work in
    arrays keeps the plan small however many aliases there are.
    """
    stage = records.withColumn("_all", _alias_values())
    present = F.transform("_all", lambda v, k: F.when(v.isNotNull() & ~F.is_variant_null(v), k))
    stage = stage.withColumn("_keys", F.array_compact(present))
    stage = stage.withColumn("_vals", F.transform("_keys", lambda k: F.get("_all", k)))
    stage = stage.withColumn("_strs", F.transform("_vals", lambda v: F.schema_of_variant(v) == "STRING"))

    def as_text(v: Column, is_string: Column) -> Column:
        return F.when(is_string, F.variant_get(v, "$", "string")).otherwise(F.to_json(v))

    stage = stage.withColumn("_texts", F.zip_with("_vals", "_strs", as_text))
    stage = stage.withColumn("_clean", TX.clean_each(F.col("_texts")))

    field_of_key = F.array(*[F.lit(FIELDS.index(_FIELD_OF_KEY[key])) for key in _KEYS])

    def field_if_usable(k: Column, i: Column) -> Column:
        return F.when(~F.get("_strs", i) | F.get("_clean", i).isNotNull(), F.get(field_of_key, k))

    stage = stage.withColumn("_fields", F.transform("_keys", field_if_usable))
    # The place of each field's first usable value, or -1, where F.get finds nothing.
    places = [(F.array_position("_fields", n) - 1).cast("int").alias(f"_w_{field}") for n, field in enumerate(FIELDS)]
    stage = stage.select("*", *places)
    parts: list[Column] = []
    for field in FIELDS:
        w = F.col(f"_w_{field}")
        parts.append(F.get("_texts", w).alias(field))
        parts.append(F.get("_clean", w).alias(f"c_{field}"))
        parts.append(F.get("_strs", w).alias(f"s_{field}"))
    skills_value = F.get("_vals", F.col("_w_skills"))
    helper = [c for c in stage.columns if c.startswith("_")]
    return stage.withColumn("f", F.struct(*parts, skills_value.alias("skills_value"))).drop(*helper)


def resolved_fields(records: DataFrame) -> DataFrame:
    """file_name, row_no and the 19 resolved fields as text."""
    resolved = resolve_aliases(records)
    return resolved.select("file_name", "row_no", *[F.col(f"f.{name}").alias(name) for name in FIELDS])


def skill_items(f: Column) -> Column:
    """Cleaned, non-empty items of the resolved skills value (list items, or a delimited string)."""
    value = f["skills_value"]
    kind = F.schema_of_variant(value)
    as_list = F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda x: F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string")).otherwise(
            F.when(~F.is_variant_null(x), F.to_json(x))
        ),
    )
    as_text = F.split(f["skills"], r"[;\n|,]+")
    raw = F.when(value.isNull(), F.array().cast("array<string>")).when(
        F.startswith(kind, F.lit("ARRAY")), as_list
    ).otherwise(as_text)
    return TX.clean_items(raw)
