"""Quality rules, collocations and source divergence against plain Python versions."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skillgrid.llm import collocations, quality_rules, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, a long, count long, rank long"
SPACES = r"[^\x20\x09-\x0D]+"


def _documents(spark, rows):
    """Documents with columns that clash with names used inside the operators."""
    return spark.createDataFrame([(*row, 1, 2, 3) for row in rows], SCHEMA)


def _rows():
    draw = random.Random(5)
    words = ["Apple", "pear", "plum", "FIG", "Éclair", "über", "12x", "a.b", "x", "lime", "kiwi", "the", "the"]
    rows = [
        (i, " ".join(draw.choices(words, k=draw.randint(0, 60))), draw.choice(["en", "de", None]), draw.choice(["s1", "s2", None]))
        for i in range(240)
    ]
    odd = [None, "", " \t\n", "one", "one two", "... !!", "a\x0bb\x0cc\rd", "the end the end the end",
           "same line\nsame line\n\nsame line \n", "new york city, " * 3000, "x " * 20_000, "🙂 🙂 🙂 🙂 ЖЖ ЖЖ"]
    rows += [(1000 + i, text, "en", "odd") for i, text in enumerate(odd)]
    return rows + rows[:20] + [(None, "a b c a b c", "en", "s1"), (7, None, None, None), (8, "zz", "one", "alone")]


@pytest.fixture(scope="module")
def rows():
    return _rows()


# --- quality rules ---------------------------------------------------------------

def _counts(text):
    words = re.findall(SPACES, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(SPACES, line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_counts_equal_a_plain_count(spark, rows):
    got = quality_rules.text_counts(_documents(spark, rows), F.col("lang")).select("doc_id", *quality_rules.COUNTS)
    expected = Counter((doc_id, *_counts(text)) for doc_id, text, *_ in rows)
    assert Counter(map(tuple, got.collect())) == expected


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, rate) for n in (1, 7, 90, 2000) for k in (0, 1, 3, n // 50) for rate in (0.02, 0.05, 0.3)]
    for rate in (0.02, 0.05, 0.3):
        chosen = [(k, n) for k, n, r in cases if r == rate and k < n * rate]
        table = spark.createDataFrame(chosen, "k long, n long")
        for k, n, p in table.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), rate)).collect():
            exact = math.fsum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
            assert p == pytest.approx(exact, rel=1e-9)


def _labelled(spark, good, bad, symbols_in_good):
    """Made-up texts of 60 different words; bad ones, and a few good ones, are full of symbols."""
    plain = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"w{i}#$%" for i in range(60))
    texts = [noisy if i < symbols_in_good else plain for i in range(good)] + [noisy] * bad
    documents = _documents(spark, [(i, text, "en", None) for i, text in enumerate(texts)])
    labels = spark.createDataFrame([(i, int(i < good)) for i in range(good + bad)], "doc_id long, quality int")
    return documents, labels


def test_rules_reject_bad_texts_once_enough_labels_prove_them_safe(spark):
    documents, labels = _labelled(spark, 400, 60, 0)
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(documents, labels, F.col("lang")).collect()}
    assert kept == {i: i < 400 for i in range(460)}


@pytest.mark.parametrize(("good", "symbols_in_good"), [(40, 0), (400, 80)])
def test_rules_stay_off_without_proof(spark, good, symbols_in_good):
    documents, labels = _labelled(spark, good, 60, symbols_in_good)
    result = quality_rules.judge_documents(documents, labels, F.col("lang"))
    assert result.filter(~F.col("kept")).count() == 0


def test_rules_without_labels_or_rows(spark, rows):
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge_documents(_documents(spark, rows), none, F.col("lang"))
    assert judged.count() == len(rows)
    assert judged.filter(F.col("kept") == F.col("base_failed")).count() == 0
    assert quality_rules.judge_documents(_documents(spark, []), none, F.col("lang")).count() == 0


# --- collocations ------------------------------------------------------------------

def _collocations(rows, least, top):
    found, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = set()
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p in candidates.keys() - inside:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return result


def test_collocations_equal_a_plain_search(spark, rows):
    got = collocations.collocations(_documents(spark, rows), least=5, top=30).collect()
    assert {tuple(r) for r in got} == _collocations(rows, 5, 30)
    assert len(got) > 40


def test_a_full_filter_changes_no_phrase(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_ROWS", 1)
    got = collocations.collocations(_documents(spark, rows), least=5, top=30).collect()
    assert {tuple(r) for r in got} == _collocations(rows, 5, 30)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(_documents(spark, [])).count() == 0
    assert collocations.collocations(_documents(spark, [(1, None, None, None), (2, "a b", "en", None)])).count() == 0


# --- source divergence ---------------------------------------------------------------

def _divergence(rows, least):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = set()
    for lang, source in counts:
        terms = [t for t, n in documents[lang].items() if n >= least]
        members = {s: counts[lang, s] for g, s in counts if g == lang}
        members[None] = sum(members.values(), Counter())  # the whole language
        wholes = {s: sum(c[t] for t in terms) + 2 * len(terms) for s, c in members.items()}

        def share(s, t):
            return 1 + 10**9 * (members[s][t] + 2) // wholes[s]

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        pairs = [(-sum(differ(share(source, t), share(s, t)) for t in terms), s.encode()) for s in members if s not in (source, None)]
        marks = [
            (-differ(share(source, t), share(None, t)), t.encode())
            for t in terms
            if members[source][t] and share(source, t) > share(None, t)
        ]
        for part, listed in (("pair", sorted(pairs)), ("term", sorted(marks)[:10])):
            result |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(listed, 1)}
    return result


@pytest.mark.parametrize("terms_per_block", [3, 4096])
def test_divergence_equals_a_plain_count(spark, rows, terms_per_block):
    report = source_divergence.divergence_report(_documents(spark, rows), 5, terms_per_block=terms_per_block)
    assert {tuple(r) for r in report.collect()} == _divergence(rows, 5)


def test_blocks_of_columns_add_up():
    draw = random.Random(3)
    counts = source_divergence.np.array([[draw.randint(0, 9) for _ in range(6)] for _ in range(40)])
    wholes = [int(w) for w in counts.sum(axis=0) + 80]
    whole = source_divergence.price_block(counts, wholes)
    assert (source_divergence.price_block(counts, wholes, columns_at_once=12) == whole).all()


def test_divergence_of_nothing(spark):
    assert source_divergence.divergence_report(_documents(spark, [])).count() == 0
    alone = source_divergence.divergence_report(_documents(spark, [(1, None, "en", "a"), (2, "", "en", "b")]))
    assert {(r.source, r.item, r.value, r["rank"]) for r in alone.collect()} == {("a", "b", 0, 1), ("b", "a", 0, 1)}
