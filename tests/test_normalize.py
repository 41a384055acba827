"""Normalisation rules on small feeds built here (all postings are made up for the tests)."""

import html.entities
import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skillgrid.functions import rules as R
from skillgrid.functions import text as TX
from skillgrid.operators import normalize as NZ
from skillgrid.sources import feed as FD

COLLECTED = datetime(2025, 5, 1, 12, 0)


def make_feed(spark, payloads, source="hh_ru"):
    rows = [
        ("test/file.json", i + 1, "array", source, COLLECTED, p if isinstance(p, str) else json.dumps(p, ensure_ascii=False))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(
        rows, "file_name string, row_no bigint, file_layout string, source_name string, collected_at timestamp, payload string"
    )


def one(df, column):
    return [r[column] for r in df.orderBy("row_no").collect()]


BASE = {"id": "x-1", "title": "Analyst", "company": "Acme"}


def rec(**fields):
    out = dict(BASE)
    out.update(fields)
    return out


def test_clean_text(spark):
    feed = make_feed(spark, [
        rec(description="Night shift<br/>in &laquo;Depot 4&raquo;<i>!</i>"),
        rec(description="&lt;b&gt;x"),
        rec(description="&amp;lt;"),
        rec(description="    "),
        rec(description="a\tb\nc\x1fd"),
        rec(description=12),
    ])
    assert one(NZ.clean_text_view(feed), "description_text") == ["Night shift in «Depot 4» !", "x", "&lt;", None, "a b c d", "12"]


def test_cleaning_decodes_every_reference_like_python(spark):
    # Made-up texts: every named reference alone, before letters and without its end, and odd white space.
    names = [f"a &{name}{rest}" for name in html.entities.html5 for rest in ("", "x1;", " b")]
    odd = [
        "&amp;lt;b&amp;gt;", "&ampamp;", "&&lt;i&gt;x", "AT&T & Co", "?a=1&utm_source=x&copy=2&b;", "&#32;", "&#x41;&#66", "&#39;&apos;&quot;", "&",
        "&nbsp;", " &nbsp;a&nbsp; b ", "&lt;br&gt;", "<>&lt;a>", "a\u2003b\x1c\x85c\u3000", "\t", "a \n", "  ", "a  b", "\u00a0", "ж  я", "", None,
    ]
    texts = names + odd
    df = spark.createDataFrame([(texts[i::7],) for i in range(7)], "texts array<string>").select("texts", TX.clean_each(F.col("texts")).alias("clean"))
    for row in df.collect():
        assert row["clean"] == [TX.clean_python(t) for t in row["texts"]]


def test_common_references_and_links_are_cleaned_without_python(spark, monkeypatch):
    monkeypatch.setattr(TX, "_clean_items_udf", lambda items: F.transform(items, lambda v: F.when(v.isNotNull(), "sent to Python")))
    texts = ["https://jobs.example/1?ref=5&utm_source=feed", "R &amp; D", "&lt;b&gt;x&lt;/b&gt;&nbsp;y", "a & b", "caf&eacute;"]
    row = spark.createDataFrame([(texts,)], "texts array<string>").select(TX.clean_each(F.col("texts")).alias("clean")).first()
    assert row["clean"] == [texts[0], "R & D", "x y", "a & b", "sent to Python"]


def test_alias_priority_and_blank_values(spark):
    feed = make_feed(spark, [
        {"id": "a", "title": "<br>", "name": "Analyst", "company": "C"},
        {"vacancy_id": 0, "id": "b", "title": "T", "company": "C"},
        {"id": "c", "title": "T", "company": "C", "skills": [], "key_skills": "python"},
        {"id": "d", "title": "T", "company": None, "company_name": "&nbsp;", "employer_name": "E"},
    ])
    fields = FD.resolved_fields(FD.objects(feed)).orderBy("row_no").collect()
    assert fields[0]["title"] == "Analyst"
    assert fields[1]["source_vacancy_id"] == "0"
    assert fields[2]["skills"] == "[]"
    assert fields[3]["company_name"] == "E"


def test_validation_and_reject_labels(spark):
    feed = make_feed(spark, [
        rec(),
        {"id": "y-2", "company": "Acme"},
        {"title": "T", "company": "C"},
        {"id": 77, "title": "&nbsp;", "company": "<br>"},
        "[1, 2]",
        '{"id": "truncated',
    ])
    rejects = NZ.split_rejects_view(feed).orderBy("row_no").collect()
    assert [r["row_no"] for r in rejects] == [1, 2, 3, 4]
    assert rejects[0]["is_valid"] and rejects[0]["message"] is None
    assert rejects[1]["message"] == "y-2: Missing required field: title"
    assert rejects[2]["message"] == "row_3: Missing required field: source_vacancy_id"
    assert rejects[3]["message"] == "77: Missing required field: title, Missing required field: company_name"


@pytest.mark.parametrize(
    "title, hint, role",
    [
        ("Product Analyst (AB tests / BI)", None, "product_analyst"),
        ("Data Analyst", "Product", "product_analyst"),
        ("Senior Machine Learning Engineer", None, "ml_engineer"),
        ("Scientist, Data Platform", None, "data_scientist"),
        ("Analyst, Data & Reporting", None, "data_analyst"),
        ("Аналитик данных", None, "other_data_role"),
        ("Dataanalyst", None, "other_data_role"),
    ],
)
def test_classify_role(spark, title, hint, role):
    payload = rec(title=title)
    if hint:
        payload["role"] = hint
    assert one(NZ.classify_role_view(make_feed(spark, [payload])), "role_code") == [role]


@pytest.mark.parametrize(
    "title, hint, level",
    [
        ("Intern Data Analyst", None, "intern"),
        ("Junior Data Scientist", None, "junior"),
        ("Senior Analyst", "junior", "junior"),
        ("Internship Analyst", None, "unknown"),
        ("Jr. Analyst", None, "junior"),
        ("Стажер", None, "unknown"),
        ("Principal Scientist", None, "lead"),
    ],
)
def test_classify_seniority(spark, title, hint, level):
    payload = rec(title=title)
    if hint:
        payload["seniority"] = hint
    assert one(NZ.classify_seniority_view(make_feed(spark, [payload])), "seniority_level") == [level]


def test_employment_format_currency_basis_period(spark):
    feed = make_feed(spark, [
        rec(employment="full time", format="remote", currency="usd", salary_type="before_tax", salary_period="per_year"),
        rec(employment_type="internship", description="Hybrid and office", currency_code="GBP", gross_type="NET", compensation_period="hourly"),
        rec(employment_type="fulltime", work_format="Office / Hybrid", currency="RUR", salary_period="project"),
        rec(employment_type=" Freelance ", title="Analyst onsite"),
    ])
    assert one(NZ.map_employment_view(feed), "employment_type") == ["full_time", "internship", "unknown", "contract"]
    assert one(NZ.classify_work_format_view(feed), "work_format") == ["remote", "hybrid", "hybrid", "office"]
    assert one(NZ.map_currency_view(feed), "currency_code") == ["USD", "RUB", "RUB", "RUB"]
    assert one(NZ.map_gross_type_view(feed), "gross_type") == ["gross", "net", "unknown", "unknown"]
    assert one(NZ.map_salary_period_view(feed), "salary_period") == ["year", "month", "project", "month"]


def test_split_location(spark):
    feed = make_feed(spark, [
        rec(location="Berlin"),
        rec(location="Austin, TX, USA"),
        rec(location=" , Georgia"),
        rec(city="Minsk", location="Moscow, Russia"),
    ])
    rows = NZ.split_location_view(feed).orderBy("row_no").collect()
    assert [(r["city"], r["country"]) for r in rows] == [
        ("Berlin", "Russia"), ("Austin", "USA"), ("Georgia", "Russia"), ("Minsk", "Russia")
    ]


def test_parse_amounts(spark):
    feed = make_feed(spark, [
        rec(salary_from="120 000,50", salary_to="120,000"),
        rec(salary_from="1,200,000", salary_to="от 90000"),
        rec(salary_from=79000, salary_to=-5),
        rec(salary_from="1_000", salary_to="12345678901"),
        rec(salary_from="NaN", salary_to="0.125"),
        rec(salary_from="9999999999.999", salary_to="9999999999.994"),
    ])
    rows = NZ.parse_amounts_view(feed).orderBy("row_no").collect()
    assert [(r["salary_from"], r["salary_to"]) for r in rows] == [
        (Decimal("120000.50"), Decimal("120.00")),
        (None, None),
        (Decimal("79000.00"), Decimal("-5.00")),
        (Decimal("1000.00"), None),
        (None, Decimal("0.13")),
        (None, Decimal("9999999999.99")),
    ]


def test_parse_published_at(spark):
    feed = make_feed(spark, [
        rec(published_at="2025-03-04T10:15:00+03:00"),
        rec(published_at="2025-03-04"),
        rec(published_at="20250304T101500Z"),
        rec(published_at="04.03.2025"),
        rec(published_at="2025-02-30"),
        rec(published_at="2025-03-04 10:15:00.1234567"),
        rec(published_at="вчера"),
    ])
    assert one(NZ.parse_published_at_view(feed), "published_at") == [
        datetime(2025, 3, 4, 7, 15),
        datetime(2025, 3, 4, 0, 0),
        datetime(2025, 3, 4, 10, 15),
        None,
        None,
        datetime(2025, 3, 4, 10, 15, 0, 123456),
        None,
    ]


def test_skills_listed_and_mentioned(spark):
    feed = make_feed(spark, [
        rec(skills=["pandas", "Docker"], description="Reports in SQL; git helps."),
        rec(skills="machine;learning", description="PostgreSQL, AB tests, mysql, python3, t-sql"),
        rec(skills=["machine;learning"]),
    ])
    rows = NZ.extract_skills_view(feed).collect()
    got = {(r["row_no"], r["skill_slug"], r["is_required"], r["match_source"]) for r in rows}
    assert got == {
        (1, "pandas", True, "manual"), (1, "git", False, "regex"), (1, "sql", False, "regex"),
        (2, "machine_learning", True, "manual"), (2, "postgresql", False, "regex"), (2, "sql", False, "regex"),
    }
    items = one(NZ.split_skills_view(make_feed(spark, [rec(skills="A/B testing; dashboard | SQL"), rec(skills=["machine;learning"]), rec(skills=None)])), "skills")
    assert items == [["A/B testing", "dashboard", "SQL"], ["machine;learning"], []]


def test_salary_record_and_checksum(spark):
    feed = make_feed(spark, [
        rec(salary_from="200", salary_to="100", currency="KZT"),
        rec(),
        '{"b": 1, "a": {"y": 2, "x": 1}}',
        '{"a":{"x":1,"y":2},"b":1}',
    ])
    salaries = NZ.build_salary_view(feed).collect()
    assert [(r["row_no"], r["salary_from"], r["salary_to"], r["currency_code"]) for r in salaries] == [
        (1, Decimal("200.00"), Decimal("100.00"), "RUB")
    ]
    sums = one(NZ.payload_checksum_view(feed), "checksum")
    assert sums[2] == sums[3] and sums[0] != sums[1]
    assert len(sums[2]) == 64


def test_checksum_tells_numbers_apart(spark):
    long = "1234567890" * 4
    same = ['{"a": 1.5, "b": "7 \\\\ 1.0"}', '{"b":"7 \\\\ 1.0","a":1.50}']
    different = ['{"a": 1}', '{"a": 1.0}', '{"a": "1"}', f'{{"a": {long}1}}', f'{{"a": {long}2}}', '{"a": [1, 2]}', '{"a": [12]}']
    sums = one(NZ.payload_checksum_view(make_feed(spark, same + different)), "checksum")
    assert sums[0] == sums[1] and len(set(sums)) == 8


def test_checksum_and_export_bring_exponents_to_one_form(spark):
    long = "12345678901234567890" * 3
    numbers = ["1e2", "100.0", "1.00E+2", "-1.25e-3", "-0.00125", "0e5", "0.0", f"{long}", "1e999999999999"]
    texts = [r[0] for r in make_feed(spark, [f'{{"a": {n}}}' for n in numbers]).select(FD.canonical_json(F.col("payload"))).collect()]
    shown = ["100.0", "100.0", "100.0", "-0.00125", "-0.00125", "0.0", "0.0", long, "1e999999999999"]
    assert texts == [f'{{"a":{n}}}' for n in shown]


def test_text_behind_an_object_makes_a_payload_unreadable(spark):
    payloads = ['{"id": 1} xx', '{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}', '{"id": 1}],[{"id": 2}', ' {"id": 1}\n']
    assert [r["row_no"] for r in FD.objects(make_feed(spark, payloads)).collect()] == [5]


def test_normalized_plan_has_no_shuffle(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/posting_feed.parquet")
    plan = NZ.normalize_postings(feed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def counted(spark, df, column):
    """``df`` with an accumulator of how often values of ``column`` are computed."""
    count = spark.sparkContext.accumulator(0)

    def seen(value):
        count.add(1)
        return value

    return df.withColumn(column, F.udf(seen, "string").asNondeterministic()(column)), count


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_records_are_parsed_and_cleaned_once(spark):
    feed = make_feed(spark, [{"id": 1, "title": "Analyst &amp; more", "skills": ["SQL &amp; Git"]}])
    plan = plan_of(NZ.extract_skills_view(feed))
    cleanings = sum(line.count("_clean_items_py(") for line in plan.splitlines() if "ArrowEvalPython" in line)
    # One call cleans the fields, the other the listed skills.
    assert (plan.count("parseJson(concat([, payload"), cleanings) == (1, 2)
    assert plan_of(feed.select(FD.canonical_json(F.col("payload")))).count("parseJson(") == 1


def test_only_values_that_a_record_holds_are_cleaned(spark, monkeypatch):
    def with_size(texts):
        return F.transform(texts, lambda t: F.concat(t, F.lit(" of "), F.size(texts).cast("string")))

    monkeypatch.setattr(TX, "clean_each", with_size)
    feed = make_feed(spark, [rec(level=None), {"name": "Analyst"}])
    resolved = FD.resolve_aliases(FD.objects(feed))
    assert one(resolved.select("row_no", "f.c_title"), "c_title") == ["Analyst of 3", "Analyst of 1"]


def test_later_aliases_stand_in_for_values_that_clean_to_nothing(spark):
    feed = make_feed(spark, [
        {"source_url": "u3", "url": " <br> ", "vacancy_url": None, "skills_raw": "SQL", "key_skills": [], "seniority": 0, "level": "x"},
        "[1]",
    ])
    fields = FD.resolve_aliases(FD.parse_records(feed)).orderBy("row_no").select("f.*").collect()
    assert (fields[0]["vacancy_url"], fields[0]["skills"], fields[0]["seniority_level"], fields[0]["s_seniority_level"]) == ("u3", "[]", "0", False)
    assert set(fields[1]) == {None}


def test_every_kind_of_white_space_becomes_a_plain_space(spark):
    spaces = [chr(c) for c in range(0x3100) if chr(c).isspace() and c != 0x20]
    texts = [f"a{space}\u2014 \u0431" for space in spaces] + ["\u0430 \u2014 \u0431\U0001f600"]
    cleaned = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "row_no int, t string").select("row_no", TX.clean_each(F.array("t"))[0].alias("c"))
    assert one(cleaned, "c") == [*["a \u2014 \u0431"] * len(spaces), texts[-1]]


def test_every_skill_wording_has_a_mark(spark):
    wordings = {
        "a_b_testing": ["a/b testing", "a / b testing", "ab test", "ab testing", "experimentation", "experiment analysis"],
        "bi": ["visualization", "visualisation", "dashboard", "dashboards", "power bi", "tableau", "bi"],
        "git": ["git", "github"], "machine_learning": ["machine learning", "ml"], "numpy": ["numpy"], "pandas": ["pandas"],
        "postgresql": ["postgres", "postgresql"], "python": ["python"], "scikit-learn": ["scikit-learn", "scikit learn", "sklearn"],
        "sql": ["sql"],
    }
    asked = [(slug, text) for slug, texts in wordings.items() for text in texts]
    found = spark.createDataFrame(asked, "slug string, text string").select("slug", R.matched_slugs(F.col("text")).alias("found"))
    assert all(r["found"] == [r["slug"]] for r in found.collect())
