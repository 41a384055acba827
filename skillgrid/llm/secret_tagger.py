"""Credentials in running text: fixed patterns, and a conditional random field for the rest.

Three patterns find assignments, access key ids and long hexadecimal runs.  A
linear-chain conditional random field then tags every token of the text as
the beginning of a secret, its inside, or outside, from the token's shape,
its neighbours and the whole text's make-up.  It learns from what the
patterns find in a sample of the corpus, and from random strings put behind
words that announce credentials, so it also finds secrets that no pattern
describes.  As many invented links, times, file names, identifiers and versions
teach it what looks like a code but is none.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.llm.sampling import sample_texts

ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "tagged")

TOKEN = re.compile(r"[\w+/~-]+(?:\.[\w+/~-]+)*(?:={1,2}(?!\w))?|[=:]")
CUES = ("password", "passwd", "pwd", "secret", "token", "key", "api_key", "apikey", "auth", "bearer", "credential")
PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+|[^A-Za-z\d]+")
PIECES, VOWELS = (0.2, 0.3, 0.4, 0.5), (0.15, 0.25, 0.33)  # limits of their shares of a token
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
WINDOW = 11
TOKENS_KEPT = 400_000
# Enough sounds to build words of many languages from.
SYLLABLES = tuple("an ber con de el fi ga har in jo ka lo man ne or pa qui re sta ter un vi wor xi yel zo ing ment ly tion news port user".split())
SPANS = "array<struct<kind:string,start:int,end:int>>"
MASK = "[secret]"


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """What the patterns find: start, position of the kind in ``KINDS``, end, and where the secret itself starts."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def _bucket(value: float, *limits: float) -> int:
    return sum(value >= limit for limit in limits)


@lru_cache
def _shape(role: str, letters: str, digits: str, size: int, pieces: int, vowels: int, marks: str, distinct: int) -> tuple[str, ...]:
    """A kind from its parts; few combinations occur, so equal kinds are built once."""
    return (
        role,
        f"size {size}",
        f"letters {letters} {size}",
        f"digits {digits}",
        f"pieces {pieces} {vowels} {_bucket(size, 3, 5, 7)}",
        f"marks {marks} {pieces}",
        f"distinct {distinct} {size}",
    )


@lru_cache(100_000)
def _kind(token: str) -> tuple[str, ...]:
    """A token's role as a neighbour, then the features of its shape."""
    if token in "=:":
        return "=", "sign"
    lower = token.lower()
    size = _bucket(len(token), 3, 6, 9, 12, 16, 20, 28, 40, 64)
    distinct = _bucket(len({*token}) / min(len(token), 24), 0.3, 0.5, 0.7)
    vowels = sum(map(lower.count, "aeiouy"))
    if token.isalpha() and (token[1:].islower() or token.isupper()):  # a plain word, as most tokens are
        role, letters = lower if lower in CUES else "word", "A" if token.isupper() else ""
        return _shape(role, letters, "0 0", size, _bucket(1 / len(token), *PIECES), _bucket(vowels / len(token), *VOWELS), "000", distinct)
    digits = sum(map(str.isdigit, token))
    letters = "".join(
        name
        for name, there in (
            ("a", lower != token and any(map(str.islower, token)) and token[1:].lower() != token[1:]),
            ("A", token.upper() == token and lower != token),
            ("9", digits > 0),
            ("_", not token.isalnum()),
        )
        if there
    )
    role = lower if lower in CUES else "number" if digits == len(token) else "word" if letters in ("", "A") else "mixed"
    classes = re.sub(r"(.)\1+", r"\1", re.sub(r"\w", "x", re.sub(r"\d", "9", token)).replace("x", "a"))
    return _shape(
        role,
        letters,
        f"{_bucket(digits / len(token), 0.01, 0.2, 0.5, 1)} {_bucket(len(classes), 2, 4, 7, 11)}",
        size,
        # Generated strings change between letters and digits often, and have few vowels.
        _bucket(len(PIECE.findall(token)) / len(token), *PIECES),
        _bucket(vowels / max(1, sum(map(str.isalpha, token))), *VOWELS),
        f"{token.count('.') > 0:d}{_bucket(token.count('/'), 1, 3)}{token.count('-') > 0:d}",
        distinct,
    )


def _make_up(roles_mixed: int, signs: int, tokens: int) -> tuple[str, str]:
    """Features of the whole text: how much of it is numbers and codes, and how much is assignments."""
    tokens = max(tokens, 1)
    return (
        f"text codes {_bucket(roles_mixed / tokens, 0.005, 0.05, 0.3)}",
        f"text signs {_bucket(signs / tokens, 0.005, 0.05, 0.3)}",
    )


@dataclass
class SecretTagger:
    """Weights of the random field: three per feature (outside, begin, inside), and the steps between tags."""

    weights: dict[str, tuple[float, float, float]]
    steps: tuple[tuple[float, ...], ...]
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _kinds: dict[tuple, int] = field(default_factory=dict, repr=False)
    _table: np.ndarray = field(default_factory=lambda: np.zeros((0, 14)), repr=False)

    def __reduce__(self):
        return SecretTagger, (self.weights, self.steps)

    def _sum(self, features) -> np.ndarray:
        return np.sum([self.weights.get(f, (0, 0, 0)) for f in features], axis=0)

    def _number(self, token: str) -> int:
        """The row of the token's kind in the score table; tokens of one kind score alike."""
        kind = _kind(token)
        number = self._kinds.get(kind)
        if number is None:
            number = self._kinds[kind] = len(self._kinds)
            role = kind[0]
            parts = [kind[1:], [f"before {role}"], [f"two before {role}"], [f"after {role}"]]
            row = np.r_[np.concatenate([self._sum(p) for p in parts]), role in ("mixed", "number"), role == "="]
            self._table = np.vstack([self._table, row])
        self._known[token] = number
        return number

    def tag(self, tokens: list[str]) -> np.ndarray:
        """The best sequence of tags (Viterbi).

        A token whose score for outside beats the others by more than any two
        steps can make up for is outside in every best sequence.  Such tokens
        cut the text into short runs, and only those are searched.
        """
        tags = np.zeros(len(tokens), np.int8)
        if not tokens or not self.weights:
            return tags
        if len(self._known) > TOKENS_KEPT:
            self._known.clear()
        known = self._known
        try:
            numbers = np.array([known[t] for t in tokens])
        except KeyError:
            numbers = np.array([known[t] if t in known else self._number(t) for t in tokens])
        table = self._table
        codes, signs = (np.bincount(numbers, minlength=len(table)) @ table[:, 12:]).astype(int)
        scores = table[numbers, :3] + self._sum(_make_up(codes, signs, len(tokens)))
        scores[1:] += table[numbers[:-1], 3:6]
        scores[2:] += table[numbers[:-2], 6:9]
        scores[:-1] += table[numbers[1:], 9:12]
        steps = np.array(self.steps)
        margin = 2 * (steps.max() - steps.min())
        open_ = np.flatnonzero(scores[:, 0] - np.maximum(scores[:, 1], scores[:, 2]) <= margin)
        if len(open_):
            for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
                first, last = run[0], run[-1]
                edges = first > 0, last < len(tokens) - 1
                tags[first : last + 1] = self._best(scores[first : last + 1].tolist(), *edges)
        return tags

    def _best(self, scores: list[list[float]], after_outside: bool, before_outside: bool) -> list[int]:
        steps = self.steps
        best = [s + (steps[OUTSIDE][tag] if after_outside else 0) for tag, s in enumerate(scores[0])]
        came_from = []
        for row in scores[1:]:
            ways = [max((best[a] + steps[a][b], -a) for a in range(3)) for b in range(3)]
            came_from.append([-way[1] for way in ways])
            best = [way[0] + s for way, s in zip(ways, row)]
        if before_outside:
            best = [b + steps[tag][OUTSIDE] for tag, b in enumerate(best)]
        path = [best.index(max(best))]
        for back in reversed(came_from):
            path.append(back[path[-1]])
        return path[::-1]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """All secrets as (start, position of the kind in ``KINDS``, end), in this order.

        Tagged secrets that a pattern's match covers are left out.
        """
        text = text or ""
        found = [span[:3] for span in pattern_spans(text)]
        tags = self.tag(TOKEN.findall(text))
        if tags.any():
            tagged: list[list[int]] = []
            for tag, m in zip(tags.tolist(), TOKEN.finditer(text)):
                if tag == INSIDE and tagged and open_span:
                    tagged[-1][1] = m.end()
                elif tag != OUTSIDE:
                    tagged.append([m.start(), m.end()])
                open_span = tag != OUTSIDE
            base = list(found)
            at = 0
            for start, end in tagged:
                while at < len(base) and base[at][2] < end:
                    at += 1
                if not any(a <= start and end <= b for a, _, b in base[max(0, at - 3) : at + 3]):
                    found.append((start, 3, end))
        return sorted(found)

    def masked(self, text: str | None) -> str | None:
        """The text with every secret replaced by ``MASK``; overlapping ones become one."""
        pieces, at = [], 0
        for start, _, end in self.spans(text):
            if start >= at:
                pieces += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*pieces, text[at:]]) if pieces else text


def _invented_secret(rng: np.random.Generator) -> str:
    """A random string in the style of generated credentials, sometimes in groups set off by colons."""
    alphabets = (
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits + "_-",
    )
    letters = alphabets[rng.integers(len(alphabets))]
    if rng.random() < 0.2:
        groups = rng.integers(len(letters), size=(rng.integers(2, 4), rng.integers(6, 17)))
        return ":".join("".join(letters[i] for i in group) for group in groups)
    body = "".join(letters[i] for i in rng.integers(len(letters), size=rng.integers(10, 65)))
    start = "".join(string.ascii_lowercase[i] for i in rng.integers(26, size=rng.integers(2, 5)))
    return f"{start}_{body}" if rng.random() < 0.3 else body


def _invented_code(rng: np.random.Generator) -> str:
    """Something made of letters, digits and signs that is no secret."""

    def pick(*options):
        return options[rng.integers(len(options))]

    def word() -> str:
        return "".join(pick(*SYLLABLES) for _ in range(rng.integers(1, 4)))

    def number(digits: int) -> str:
        return str(rng.integers(10 ** (digits - 1), 10**digits))

    def words(sign: str, most: int = 5) -> str:
        return sign.join(word() for _ in range(rng.integers(2, most + 1)))

    year, month, day = rng.integers(1970, 2040), rng.integers(1, 13), rng.integers(1, 29)
    clock = ":".join(f"{rng.integers(60):02}" for _ in range(rng.integers(2, 4)))
    kind = rng.integers(8)
    if kind < 2:
        host = pick(f"www.{word()}.com", f"{word()}.{pick('org', 'de', 'co.uk')}", f"{word()}:{number(4)}")
        place = pick(f"{year}/{month:02}/{day:02}", number(5), words("/", 8), f"{word()}/v{number(1)}/{word()}/{number(4)}")
        page = pick(word(), words("-"), f"{words('-')}-{number(5)}", f"{word()}.{pick('html', 'php', 'py')}")
        query = pick("", "", f"?{word()}={number(3)}", f"?{word()}={word()}&{word()}={number(2)}", f"#{word()}", f"#L{number(3)}")
        return f"{pick('https://', 'http://', '')}{host}/{place}/{page}{query}"
    if kind == 2:
        return f"{year}-{month:02}-{day:02}{pick('T', ' ')}{clock}{pick('', 'Z', '+02:00', '.' + number(3) + 'Z')}"
    if kind == 3:
        stem = pick(f"{pick('IMG', 'DSC', 'scan', word())}_{year}{month:02}{day:02}", words("_"), f"{words('-')}-{year}", f"{word()}{number(4)}")
        return f"{stem}{pick('', '_final', '-v' + number(1), '(1)')}.{pick('jpg', 'jpeg', 'png', 'pdf', 'tar.gz', 'docx', 'csv')}"
    if kind == 4:
        parts = [word().capitalize() for _ in range(rng.integers(2, 7))]
        parts.insert(int(rng.integers(len(parts))), pick("", "", "HTTP", "ID", "XML", "URL"))
        name = "".join(parts)
        return pick(name, name[0].lower() + name[1:]) + pick("", "", number(1), number(2))
    if kind == 5:
        return pick(words("_"), words("_").upper(), f"{words('.')}.{word().capitalize()}") + pick("", "_" + number(2), "_" + number(1))
    if kind == 6:
        version = ".".join(str(rng.integers(40)) for _ in range(rng.integers(2, 5)))
        return f"{pick('', 'v', word() + '-', word() + '==')}{version}{pick('', '-beta.' + number(1), 'rc1', '-SNAPSHOT', '+build.' + number(3))}"
    return pick(f"/{words('/')}/{words('-', 3)}", f"+{number(2)}-{number(3)}-{number(7)}", f"{pick('DE', 'EN', 'ISO', 'RFC')}-{number(4)}-{number(2)}", f"978-{number(1)}-{number(5)}-{number(3)}-{number(1)}")


def _windows(texts: list[str], rng: np.random.Generator) -> tuple[list[list[tuple]], np.ndarray]:
    """Stretches of ``WINDOW`` tokens as features, and their tags."""
    features, tags = [], []

    def add(tokens: list[str], marks: list[int], make_up: tuple[str, str]) -> None:
        kinds = [_kind(t) for t in tokens]
        roles = ["edge", "edge", *(k[0] for k in kinds), "edge"]
        features.append(
            [
                (*k[1:], f"before {roles[i + 1]}", f"two before {roles[i]}", f"after {roles[i + 3]}", *make_up)
                for i, k in enumerate(kinds)
            ]
        )
        tags.append(marks)

    for text in texts:
        found = list(TOKEN.finditer(text))
        if len(found) < WINDOW:
            continue
        tokens, marks = [m[0] for m in found], np.zeros(len(found), int)
        starts, doubtful = np.array([m.start() for m in found]), np.zeros(len(found), bool)
        for _, kind, end, secret in pattern_spans(text):
            inside = np.flatnonzero((starts >= secret) & (starts < end))
            marks[inside] = INSIDE
            marks[inside[:1]] = BEGIN
            # Long numbers may be secrets or not, so nothing is learned from them.
            doubtful[inside] |= kind == 2 and text[secret:end].isdigit()
        roles = [_kind(t)[0] for t in tokens]
        unusual = np.array([r in ("mixed", "number") for r in roles])
        make_up = _make_up(int(unusual.sum()), roles.count("="), len(tokens))
        centres = rng.choice(np.flatnonzero(unusual), min(6, int(unusual.sum())), replace=False) if unusual.any() else []
        for centre in [*centres, *rng.integers(len(tokens), size=3)]:
            first = int(np.clip(centre - rng.integers(2, WINDOW - 2), 0, len(tokens) - WINDOW))
            here = slice(first, first + WINDOW)
            if not doubtful[here].any():
                add(tokens[here], marks[here].tolist(), make_up)
        # The same text with an invented secret, most times announced by a word, and with harmless codes.
        for is_secret in (True, False, False, False):
            first = int(rng.integers(len(tokens) - WINDOW + 1))
            if marks[first : first + WINDOW].any():
                continue
            announced = rng.random() < (0.7 if is_secret else 0.1)
            cue = [CUES[rng.integers(len(CUES))], *["="] * int(rng.random() < 0.7)] if announced else []
            code = TOKEN.findall(_invented_secret(rng) if is_secret else _invented_code(rng))[: WINDOW - 4]
            at = int(rng.integers(1, WINDOW - len(cue) - len(code)))
            new = [*tokens[first : first + at], *cue, *code]
            marked = [OUTSIDE] * WINDOW
            if is_secret:
                marked[len(new) - len(code) : len(new)] = [BEGIN, *[INSIDE] * (len(code) - 1)]
            add([*new, *tokens[first + at : first + at + WINDOW - len(new)]], marked, make_up)
    return features, np.array(tags, int).reshape(-1, WINDOW)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _fit(features: list[list[tuple]], tags: np.ndarray, rounds: int = 150, ridge: float = 1e-4) -> SecretTagger:
    """Maximise the likelihood of the tag sequences by gradient steps (Adam)."""
    names = {f: i for i, f in enumerate(sorted({f for w in features for t in w for f in t}))}
    width = max(len(t) for w in features for t in w)
    ids = np.array([[[*(names[f] for f in t), *[len(names)] * (width - len(t))] for t in w] for w in features])
    count = len(features)
    truth = np.eye(3)[tags]
    true_steps = np.einsum("swa,swb->ab", truth[:, :-1], truth[:, 1:])
    sizes = (len(names) + 1) * 3, 9
    values, mean, square = np.zeros(sum(sizes)), np.zeros(sum(sizes)), np.zeros(sum(sizes))
    for turn in range(1, rounds + 1):
        weights, steps = values[: sizes[0]].reshape(-1, 3), values[sizes[0] :].reshape(3, 3)
        scores = weights[ids].sum(axis=2)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for i in range(1, WINDOW):
            ahead[:, i] = _log_sum(ahead[:, i - 1, :, None] + steps, 1) + scores[:, i]
        for i in range(WINDOW - 2, -1, -1):
            behind[:, i] = _log_sum(steps + (scores[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - total[:, None, None])
        pairs = ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        missing = np.repeat((truth - expected).reshape(-1, 3), width, axis=0)
        slope = np.column_stack([np.bincount(ids.ravel(), missing[:, t], len(names) + 1) for t in range(3)])
        slope = np.r_[slope.ravel(), (true_steps - np.exp(pairs).sum(axis=(0, 1))).ravel()] / count - ridge * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    weights = values[: sizes[0]].reshape(-1, 3)
    return SecretTagger(
        {f: tuple(weights[i].tolist()) for f, i in names.items()}, tuple(map(tuple, values[sizes[0] :].reshape(3, 3).tolist()))
    )


def train(documents: DataFrame, texts: int = 800, characters_per_text: int = 8_000, seed: int = 7) -> SecretTagger:
    """Learn from a bounded random sample: one stretch of ``characters_per_text`` from anywhere in each text.

    Without usable texts the tagger finds nothing and the patterns stand alone.
    """
    sample = sample_texts(documents, texts, characters_per_text, anywhere=True)
    features, tags = _windows(sample, np.random.default_rng(seed))
    return _fit(features, tags) if features else SecretTagger({}, ((0.0,) * 3,) * 3)


def secret_spans(tagger: SecretTagger, text: Column) -> Column:
    """Every secret of a whole text as (kind, start, end), by start; positions count code points."""

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(
                lambda t: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in tagger.spans(t)]
            )

    return spans(text)


def mask_secrets(tagger: SecretTagger, text: Column) -> Column:
    """The whole text with its secrets masked; null stays null."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(tagger.masked)

    return masked(text)


def scan_documents(documents: DataFrame) -> DataFrame:
    """Each document's secrets: counts per pattern, a digest of the patterns' spans, and all spans as text.

    Null and empty texts have none.  Repeated rows are scanned each.
    """
    found = documents.select("doc_id", secret_spans(train(documents), F.col("text")).alias("found"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(written(F.filter("found", lambda s: s.kind != KINDS[3])).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
