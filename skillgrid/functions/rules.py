"""Transparent classification rules for postings, as column expressions.

Matching runs on lower-cased text with Unicode word boundaries (``(?U)``),
so ``sql`` does not match inside ``postgresql`` or ``python3``.  The first
matching rule wins; rule order therefore decides between overlapping titles.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillgrid.functions.text import once

U = "(?U)"

# Role rules in priority order: (code, name, group, pattern on title + hint).
ROLE_RULES = [
    ("product_analyst", "Product Analyst", "product", r"\bproduct\b.*\banalyst\b|\banalyst\b.*\bproduct\b"),
    ("ml_engineer", "ML Engineer", "ml", r"\bml engineer\b|\bmachine learning engineer\b"),
    ("data_scientist", "Data Scientist", "data", r"\bdata scientist\b|\bscientist\b.*\bdata\b"),
    ("data_analyst", "Data Analyst", "analytics", r"\bdata analyst\b|\banalyst\b.*\bdata\b"),
]
# The role given when no rule matches.
FALLBACK_ROLE = ("other_data_role", "Other Data Role", "data")

# Seniority rules in priority order: (level, pattern on title + hint); else "unknown".
SENIORITY_RULES = [
    ("intern", r"\bintern\b|\btrainee\b|\bstajer\b|\bstazher\b"),
    ("junior", r"\bjunior\b|\bjr\b"),
    ("middle", r"\bmiddle\b|\bmid\b"),
    ("senior", r"\bsenior\b|\bsr\b"),
    ("lead", r"\blead\b|\bprincipal\b"),
]

# The skill dictionary: slug -> (display name, category, pattern).
SKILLS = {
    "python": ("Python", "programming", r"\bpython\b"),
    "sql": ("SQL", "database", r"\bsql\b"),
    "postgresql": ("PostgreSQL", "database", r"\bpostgres(?:ql)?\b"),
    "pandas": ("pandas", "analytics", r"\bpandas\b"),
    "numpy": ("NumPy", "analytics", r"\bnumpy\b"),
    "scikit-learn": ("scikit-learn", "ml", r"\bscikit[- ]learn\b|\bsklearn\b"),
    "a_b_testing": (
        "A/B testing",
        "product_analytics",
        r"\ba\s*/\s*b testing\b|\bab test(?:ing)?\b|\bexperimentation\b|\bexperiment analysis\b",
    ),
    "machine_learning": ("Machine Learning", "ml", r"\bmachine learning\b|\bml\b"),
    "bi": (
        "BI / Visualization",
        "bi",
        r"\bvisuali[sz]ation\b|\bdashboards?\b|\bpower bi\b|\btableau\b|\bbi\b",
    ),
    "git": ("Git", "tooling", r"\bgit\b|\bgithub\b"),
}

# Texts with a skill hold one of these words, which are found far sooner than its pattern.
SKILL_MARKS = {
    "python": ("python",),
    "sql": ("sql",),
    "postgresql": ("postgres",),
    "pandas": ("pandas",),
    "numpy": ("numpy",),
    "scikit-learn": ("scikit", "sklearn"),
    "a_b_testing": ("b test", "experiment"),
    "machine_learning": ("machine learning", "ml"),
    "bi": ("visuali", "dashboard", "tableau", "bi"),
    "git": ("git",),
}

# Employment synonyms, compared with the whole cleaned, lower-cased value.
EMPLOYMENT = [
    ("full_time", ("full_time", "full-time", "full time")),
    ("part_time", ("part_time", "part-time", "part time")),
    ("internship", ("internship", "intern")),
    ("contract", ("contract", "freelance")),
    ("project", ("project",)),
]

# Work format substrings over format field, title and description, in order.
WORK_FORMATS = [
    ("hybrid", ("hybrid",)),
    ("remote", ("remote",)),
    ("office", ("office", "onsite")),
]

KEPT_CURRENCIES = ("RUB", "USD", "EUR")
GROSS_TYPES = [("gross", ("gross", "before_tax")), ("net", ("net", "after_tax"))]
SALARY_PERIODS = [
    ("month", ("month", "monthly", "per_month")),
    ("year", ("year", "yearly", "per_year")),
    ("project", ("project",)),
]
DEFAULT_COUNTRY = "Russia"


def matches(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(U + pattern), F.lit(False))


def search_text(*parts: Column) -> Column:
    """Non-empty parts joined by one space, lower-cased."""
    return F.lower(F.concat_ws(" ", *[F.nullif(p, F.lit("")) for p in parts]))


def classify_role(title: Column, hint: Column) -> Column:
    """struct<code, name, group> of the first matching role rule."""
    return once(search_text(title, hint), _role)


def _role(text: Column) -> Column:

    def role(code: str, name: str, group: str) -> Column:
        return F.struct(F.lit(code).alias("code"), F.lit(name).alias("name"), F.lit(group).alias("group"))

    out = None
    for code, name, group, pattern in ROLE_RULES:
        cond = matches(text, pattern)
        out = F.when(cond, role(code, name, group)) if out is None else out.when(cond, role(code, name, group))
    return out.otherwise(role(*FALLBACK_ROLE))


def classify_seniority(title: Column, hint: Column) -> Column:
    return once(search_text(title, hint), _seniority)


def _seniority(text: Column) -> Column:
    out = None
    for level, pattern in SENIORITY_RULES:
        cond = matches(text, pattern)
        out = F.when(cond, F.lit(level)) if out is None else out.when(cond, F.lit(level))
    return out.otherwise(F.lit("unknown"))


def _lookup(value: Column, table, default: str) -> Column:
    out = None
    for target, words in table:
        cond = F.coalesce(value.isin(*words), F.lit(False))
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return out.otherwise(F.lit(default))


def map_employment(cleaned: Column) -> Column:
    return _lookup(F.lower(cleaned), EMPLOYMENT, "unknown")


def classify_work_format(cleaned_format: Column, title: Column, description: Column) -> Column:
    return find_work_format(search_text(F.lower(cleaned_format), title, description))


def find_work_format(lowered: Column) -> Column:
    """The first work format that a lower-cased text names."""
    def found(text: Column) -> Column:
        out = None
        for target, words in WORK_FORMATS:
            cond = F.lit(False)
            for word in words:
                cond = cond | F.coalesce(text.contains(word), F.lit(False))
            out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
        return out.otherwise(F.lit("unknown"))

    return once(lowered, found)


def map_currency(cleaned: Column) -> Column:
    code = F.upper(cleaned)
    return F.when(code.isin(*KEPT_CURRENCIES), code).otherwise(F.lit("RUB"))


def map_gross_type(cleaned: Column) -> Column:
    return _lookup(F.lower(cleaned), GROSS_TYPES, "unknown")


def map_salary_period(cleaned: Column) -> Column:
    return _lookup(F.lower(cleaned), SALARY_PERIODS, "month")


def _mentions(text: Column, slug: str) -> Column:
    marked = reduce(or_, [text.contains(mark) for mark in SKILL_MARKS[slug]])
    return F.coalesce(marked & matches(text, SKILLS[slug][2]), F.lit(False))


def skill_hits(text: Column) -> list[tuple[str, Column]]:
    """(slug, matched?) for every dictionary skill, in slug order."""
    return [(slug, _mentions(text, slug)) for slug in sorted(SKILLS)]


def matched_slugs(text: Column) -> Column:
    """Sorted distinct slugs whose pattern matches the (lower-cased) text."""
    return once(text, lambda t: F.array_compact(F.array(*[F.when(hit, F.lit(slug)) for slug, hit in skill_hits(t)])))


def skill_entries(listed_text: Column, mention_text: Column) -> Column:
    """array<struct<slug, name, category, is_required, match_source>> sorted by slug.

    A skill in the listed skills is required ('manual'); one only mentioned in
    the title or description is optional ('regex').
    """

    def entry(slug: str, required: bool, source: str) -> Column:
        name, category, _ = SKILLS[slug]
        return F.struct(
            F.lit(slug).alias("slug"),
            F.lit(name).alias("name"),
            F.lit(category).alias("category"),
            F.lit(required).alias("is_required"),
            F.lit(source).alias("match_source"),
        )

    def found(texts: Column) -> Column:
        return F.array_compact(F.array(*[
            F.when(_mentions(texts["listed"], slug), entry(slug, True, "manual")).when(
                _mentions(texts["mention"], slug), entry(slug, False, "regex")
            )
            for slug in sorted(SKILLS)
        ]))

    return once(F.struct(listed_text.alias("listed"), mention_text.alias("mention")), found)


def split_location(city: Column, country: Column, location: Column) -> tuple[Column, Column]:
    """(city, country) from explicit cleaned fields, else the comma-separated location."""
    parts = F.filter(F.transform(F.split(location, ","), lambda p: F.trim(p)), lambda p: p != "")
    first = F.try_element_at(parts, F.lit(1))
    last = F.when(F.size(parts) > 1, F.try_element_at(parts, F.lit(-1)))
    return F.coalesce(city, first), F.coalesce(country, last, F.lit(DEFAULT_COUNTRY))
