"""Byte-pair encoding of whole texts, and decoding.

An encoding is right exactly when every pair of neighbouring tokens is: when
merging the text of the two by rank gives the two back.  So the encoder takes
the longest vocabulary entry at each position, found for all positions in one
Aho-Corasick pass, checks it against the token before in a table of
compatible pairs, and steps back where no entry fits.  Each position is given
up at most once, which keeps the work linear in the length of the text.

Token ids travel as little-endian unsigned 32-bit integers in one binary
value.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_END = "</w>"
END = "\n"  # stands for the word end in the automaton; no byte is written with this character
WORDS_KEPT = 400_000
WORD_LENGTH_KEPT = 64
PAIRS_KEPT = 500_000
# Texts of these characters alone need no Unicode normalisation and split alike in every library.
UNUSUAL = re.compile(r"[^\t\n\r -~¡-ÿ]")


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe:
    """A vocabulary with word ends, read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self):
        return WordBpe, (self.definition,)

    @cached_property
    def _parts(self) -> dict:
        parts = json.loads(self.definition)
        if parts["model"]["type"] != "BPE" or parts["model"]["end_of_word_suffix"] != WORD_END:
            raise ValueError("the tokenizer file must hold a BPE vocabulary with word ends")
        return parts

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    @cached_property
    def _added(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self._parts["added_tokens"]}

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")" if longest_first else "(?!)()")

    @cached_property
    def _word_pattern(self) -> regex.Pattern:
        splits = [p["pattern"]["Regex"] for p in self._parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        return regex.compile(splits[0])

    @cached_property
    def _bytes(self) -> dict[int, str]:
        return _byte_characters()

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token: number
            for token, number in self._parts["model"]["vocab"].items()
        }

    @cached_property
    def _texts(self) -> dict[int, str]:
        return {number: text for text, number in self._ids.items()}

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """For each pair that merges, its rank and the token it becomes."""
        merges = {}
        for rank, pair in enumerate(self._parts["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            right = right.removesuffix(WORD_END) + END if right.endswith(WORD_END) else right
            merges[self._ids[left], self._ids[right]] = rank, self._ids[left + right]
        return merges

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, number in self._ids.items():
            automaton.add_word(text, (len(text), number))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self) -> dict[tuple[int | None, int], bool]:
        return {}

    @cached_property
    def _words(self) -> dict[str, bytes]:
        return {}

    def _merge_by_rank(self, text: str) -> list[int]:
        """The plain definition of byte-pair encoding; only used on the text of two tokens."""
        body = text.removesuffix(END)
        symbols = [*body[:-1], body[-1:] + text[len(body) :]]
        tokens = [self._ids[s] for s in symbols]
        while True:
            found = [(self._merges[p][0], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self._merges]
            if not found:
                return tokens
            at = min(found)[1]
            tokens[at : at + 2] = [self._merges[tokens[at], tokens[at + 1]][1]]

    def _fits(self, before: int | None, token: int) -> bool:
        """Whether ``token`` may follow ``before``, or start a word."""
        known = self._compatible.get((before, token))
        if known is None:
            if before is None:
                known = self._merge_by_rank(self._texts[token]) == [token]
            else:
                known = self._merge_by_rank(self._texts[before] + self._texts[token]) == [before, token]
            if len(self._compatible) >= PAIRS_KEPT:
                self._compatible.clear()
            self._compatible[before, token] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        text = "".join(map(self._bytes.__getitem__, word.encode("utf-8", "replace"))) + END
        choices: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, (length, token) in self._automaton.iter(text):
            choices[last + 1 - length].append((length, token))  # shortest first
        given_up: set[int] = set()
        taken: list[tuple[int, int, int]] = []  # start, choice, token
        at, choice = 0, len(choices[0]) - 1
        while at < len(text):
            before = taken[-1][2] if taken else None
            while choice >= 0:
                length, token = choices[at][choice]
                if at + length not in given_up and self._fits(before, token):
                    break
                choice -= 1
            if choice >= 0:
                taken.append((at, choice, token))
                at += length
                choice = len(choices[at]) - 1 if at < len(text) else 0
            else:
                given_up.add(at)
                at, choice, _ = taken.pop()
                choice -= 1
        return [token for _, _, token in taken]

    def _split(self, text: str) -> list[str]:
        if UNUSUAL.search(text) is None:
            return self._word_pattern.findall(text.lower())
        plain = self._library.normalizer.normalize_str(text)
        return [plain[start:end] for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(plain)]

    def _encode_plain(self, text: str) -> bytes:
        words, known = self._split(text), self._words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > WORDS_KEPT:
                known.clear()
            fresh = {w: np.array(self.encode_word(w), dtype="<u4").tobytes() for w in {*words} if w not in known}
            known.update((w, ids) for w, ids in fresh.items() if len(w) <= WORD_LENGTH_KEPT)
            return b"".join([known[w] if w in known else fresh[w] for w in words])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        parts = self._added_pattern.split(text)
        if len(parts) == 1:
            return self._encode_plain(text)
        return b"".join(
            self._added[part].to_bytes(4, "little") if i % 2 else self._encode_plain(part)
            for i, part in enumerate(parts)
        )

    @cached_property
    def _offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, each followed by a space, and where each token starts."""
        texts = {n: t for t, n in self._parts["model"]["vocab"].items()} | {n: t for t, n in self._added.items()}
        pieces = [(texts[n] + " ").encode() if n in texts else b"" for n in range(max(texts) + 1)]
        return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])

    def decode(self, ids: bytes | None) -> str:
        """The text of the tokens, separated by spaces, as a vocabulary without a decoder defines it."""
        tokens = np.frombuffer(ids or b"", dtype="<u4").astype(np.int64)
        if not len(tokens):
            return ""
        pieces, offsets = self._offsets
        starts, lengths = offsets[tokens], offsets[tokens + 1] - offsets[tokens]
        ends = np.cumsum(lengths)
        where = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
        return pieces[where[:-1]].tobytes().decode()


def load_vocabulary(spark: SparkSession, path: str):
    """Read a tokenizer file (about 2 MB) once and share it with every task."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(WordBpe(file.read()))


def encode(vocabulary, text: Column) -> Column:
    """The token ids of a whole text as one binary value; a null text has none."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(vocabulary.value.encode)

    return encoded(text)


def encode_and_decode(vocabulary, text: Column) -> Column:
    """A struct of the token ids and the text decoded from those ids again."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = texts.map(vocabulary.value.encode)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(vocabulary.value.decode)})

    return both(text)


def token_digests(documents: DataFrame, vocabulary) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the decoded text."""
    coded = documents.select("doc_id", encode_and_decode(vocabulary, F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
