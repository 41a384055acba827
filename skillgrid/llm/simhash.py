"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Documents whose fingerprints differ in at most ``radius`` bits are linked,
and linked documents form groups.  Comparing every pair is out of the
question, so fingerprints are looked up by masks: a family of bit masks built
so that for any choice of ``radius`` bits one mask avoids them all.  Two
linked fingerprints therefore agree on at least one mask, with certainty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.llm.components import connected_components
from skillgrid.session import materialize

BITS = 64
HASH_SEED = 42
COMPARED_AT_ONCE = 2048
ROWS = "mask long, print long, other long"


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The majority of each bit over the hashes of all shingles, as a signed 64-bit integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a : b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[size - 1 :])),
        np.uint64,
        len(words) - size + 1,
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a whole text; null and blank texts have zero."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return prints(text.cast("binary"))


def covering_masks(free_bits: int, radius: int) -> list[int]:
    """Masks over ``free_bits`` such that any ``radius`` of the bits are outside one of them.

    Every free bit gets a non-zero code of ``radius + 1`` bits, and each
    non-zero selector gives the mask of the bits whose code has an odd number
    of ones in common with it.  The codes of any ``radius`` bits leave one
    selector that is even with all of them.  A mask keeps about half the bits.
    """
    codes = (1 << (radius + 1)) - 1
    positions = [b for b in range(BITS) if free_bits >> b & 1]
    return [
        sum(1 << b for i, b in enumerate(positions) if ((i % codes + 1) & selector).bit_count() % 2)
        for selector in range(1, codes + 1)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _by_finer_masks(rows: np.ndarray, radius: int) -> np.ndarray:
    """Rows of a bucket too full to compare, once for each mask that also covers its open bits."""
    finer = []
    for mask in np.unique(rows[0]):
        own = rows[:, rows[0] == mask]
        known = int(mask) & ((1 << BITS) - 1)
        for more in covering_masks(~known & ((1 << BITS) - 1), radius):
            finer.append(np.vstack([np.full(own.shape[1], _signed(known | more)), own[1:]]))
    return np.hstack(finer)


def _links(rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect what belongs together in each bucket, without those that connect nothing new."""
    prints = rows[1].view(np.uint64)  # bits are counted without a sign
    left = np.repeat(starts + sizes, sizes) - np.arange(len(prints))  # rows from here to the bucket's end
    group = np.arange(len(prints))
    found = []

    def leader(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    here = np.flatnonzero(left > 1)
    step = 1
    while len(here):
        near = np.bitwise_count(prints[here] ^ prints[here + step]) <= radius
        near &= group[here] != group[here + step]
        for i in here[near].tolist():
            a, b = leader(i), leader(i + step)
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((rows[1, i], rows[1, i + step]))
        if near.any():
            while not np.array_equal(group, group[group]):
                group = group[group]
        step += 1
        here = here[left[here] > step]
    return np.array(found, np.int64).reshape(-1, 2).T


def _compare_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each bucket, which arrive sorted by mask and masked fingerprint.

    Gives links between fingerprints (mask null), and the rows of overfull
    buckets with finer masks.  Only one bucket is held beyond a batch, and never more
    rows than are compared at once.
    """

    def batch(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["mask", "print", "other"])

    def refined(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, rows.shape[1], COMPARED_AT_ONCE):
            finer = _by_finer_masks(rows[:, at : at + COMPARED_AT_ONCE], radius)
            yield batch(*finer, [None] * finer.shape[1])

    def closed(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        key = rows[1] & rows[0]
        starts = np.flatnonzero(np.r_[True, (np.diff(key) != 0) | (np.diff(rows[0]) != 0)])
        sizes = np.diff(np.r_[starts, rows.shape[1]])
        full = np.repeat(sizes > COMPARED_AT_ONCE, sizes)
        if full.any():
            yield from refined(rows[:, full])
        several = np.repeat((sizes > 1) & (sizes <= COMPARED_AT_ONCE), sizes)
        sizes = sizes[(sizes > 1) & (sizes <= COMPARED_AT_ONCE)]
        if len(sizes):
            a, b = _links(rows[:, several], np.cumsum(sizes) - sizes, sizes, radius)
            if len(a):
                yield batch([None] * len(a), a, b)

    held, overfull = np.empty((2, 0), np.int64), None
    for arrived in batches:
        if not arrived.num_rows:
            continue
        rows = np.vstack([arrived.column(i).to_numpy(zero_copy_only=False) for i in range(2)])
        rows = np.hstack([held, rows])
        key = rows[1] & rows[0]
        if overfull is not None:
            more = (rows[0] == overfull[0]) & (key == overfull[1])
            yield from refined(rows[:, more])
            rows, key = rows[:, ~more], key[~more]
            if not rows.shape[1]:
                held = rows
                continue
            overfull = None
        last = (rows[0] == rows[0, -1]) & (key == key[-1])
        yield from closed(rows[:, ~last])
        held = rows[:, last]
        if held.shape[1] > COMPARED_AT_ONCE:
            overfull = held[0, 0], held[0, 0] & held[1, 0]
            yield from refined(held)
            held = held[:, :0]
    yield from closed(held)


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (print, other) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row (print) per distinct fingerprint.  A bucket is all
    fingerprints that agree on a mask.  Buckets beyond what one task compares
    at once are dealt out again by finer masks, which cover the bits still
    open, so nothing is skipped; open bits halve each time.
    """
    first = F.array(*(F.lit(_signed(m)) for m in covering_masks((1 << BITS) - 1, radius)))
    rows = prints.select(F.explode(first).alias("mask"), "print")
    links = None
    while True:
        key = F.col("mask").bitwiseAND(F.col("print"))
        compared = materialize(
            rows.repartition(F.col("mask"), key)
            .sortWithinPartitions("mask", key)
            .mapInArrow(lambda batches: _compare_buckets(batches, radius), ROWS),
            "near-links",
        )
        found = compared.filter(F.col("mask").isNull()).select("print", "other")
        links = found if links is None else links.unionByName(found)
        rows = compared.filter(F.col("mask").isNotNull()).select("mask", "print")
        if rows.isEmpty():
            return links


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and group: the smallest id it is linked to, itself included.

    Links are followed from document to document.  Repeated rows are equal
    documents.  Rows without a ``doc_id`` get a fingerprint, link nothing and
    have no group.
    """
    printed = materialize(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "prints")
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("first_id")).filter(F.col("first_id").isNotNull())
    groups = connected_components(near_links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    linked = groups.join(distinct, "print")
    names = linked.groupBy("component").agg(F.min("first_id").alias("least_id"))
    names = groups.join(names, "component").select("print", "least_id")
    named = distinct.join(names, "print", "left").select(
        "print", F.coalesce("least_id", "first_id").alias("component_id")
    )
    return printed.join(named, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
