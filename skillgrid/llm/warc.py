"""Derived WARC records: metadata and plain text of captured HTTP responses.

Every response gives a ``metadata`` record with its HTTP status, headers and
digests, and, if it holds text, a ``conversion`` record with the plain text.
Both name the response in ``WARC-Refers-To`` and keep its URI and date.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ = (
    "status int, http_headers array<struct<name:string,value:string>>, charset string, "
    "block_digest string, payload_digest string, text string"
)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    # A tag ends at the first > outside its quoted values.
    r"""|<(/?[a-z][a-z0-9]*)(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
HEAD_END = re.compile(rb"\r?\n\r?\n")
INLINE = set("a abbr b bdi bdo cite code em font i kbd mark q s samp small span strong sub sup time u var wbr".split())
CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n", re.IGNORECASE)
CUT_SHORT = re.compile(rb"\r?(?:\n[0-9a-f]*[ \t]*(?:;[^\n]*)?\r?)?\Z", re.IGNORECASE)
READABLE = re.compile(rb"\xff\xfe|\xfe\xff|[^\x00-\x08\x0e-\x1a\x1c-\x1f]*\Z")  # UTF-16, or no control characters
PACKED = set("gzip x-gzip deflate compress x-compress br zstd".split())
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


def sha1_digest(raw: bytes) -> str:
    """A digest in the form that WARC headers carry."""
    return "sha1:" + base64.b32encode(hashlib.sha1(raw).digest()).decode()


def plain_text(markup: str) -> str:
    """The visible text of an HTML page: one line per block, entities decoded, white space collapsed."""

    def gap(m: re.Match) -> str:
        return "" if m[2] and m[2].lower().lstrip("/") in INLINE else "\n"

    lines = (" ".join(line.split()) for line in html.unescape(MARKUP.sub(gap, markup)).split("\n"))
    return "\n".join(line for line in lines if line)


def _join_chunks(body: bytes) -> bytes | None:
    """The data of a chunked body, as far as it was received; null if a later chunk is damaged.

    A body that doesn't start with a chunk was joined before it was stored.
    """
    parts, at = [], 0
    while chunk := CHUNK.match(body, at):
        at = chunk.end() + int(chunk[1], 16)
        parts.append(body[chunk.end() : at])
        if at == chunk.end() or at >= len(body):
            return b"".join(parts)
    if not parts:
        return body
    return b"".join(parts) if CUT_SHORT.match(body, at) else None


def _inflate(body: bytes, window: int) -> bytes:
    """All members of a gzip body, or the one stream of another; what follows them is padding."""
    parts = []
    while not parts or body.startswith(b"\x1f\x8b"):
        stream = zlib.decompressobj(window)
        parts.append(stream.decompress(body))
        body = stream.unused_data.lstrip(b"\0")
    return b"".join(parts)


def _unpack(body: bytes, coding: str) -> bytes | None:
    """The body without one coding; null if it can't be undone, as for codings other than gzip and deflate.

    Some archives unpack bodies but keep the header, so a readable body stays as it is.
    """
    if coding == "chunked":
        return _join_chunks(body)
    if coding not in PACKED or READABLE.match(body):
        return body
    for window in (47, -15):  # gzip or zlib by their header, then deflate without one
        try:
            return _inflate(body, window)
        except zlib.error:
            continue
    return None


def _decoded(body: bytes | None, codings: str) -> bytes | None:
    """The body without the listed codings, the last applied undone first; null if one can't be."""
    for coding in reversed(codings.lower().split(",")):
        body = None if body is None else _unpack(body, coding.strip())
    return body


def read_response(block: bytes | None) -> tuple:
    """Status, headers, charset, digests and text of an HTTP response.

    The payload digest is that of the body as the server meant it, its chunks
    joined.  The text is null for other media and for packed bodies that can't
    be unpacked.
    """
    block = bytes(block or b"")
    end = HEAD_END.search(block)
    head, body = (block[: end.start()], block[end.end() :]) if end else (block, b"")
    first, *lines = re.split("\r?\n", head.decode("latin-1"))
    if not first.startswith("HTTP/"):
        return None, [], None, sha1_digest(block), sha1_digest(block), None
    headers = [tuple(part.strip() for part in line.partition(":")[::2]) for line in lines if ":" in line]
    by_name = {name.lower(): value for name, value in headers}
    status = re.match(r"HTTP/\S+ +(\d{3})\b", first)
    media = by_name.get("content-type", "text/html").lower()
    text = charset = None
    sent = _decoded(body, by_name.get("transfer-encoding", ""))
    payload = _decoded(sent, by_name.get("content-encoding", "")) if re.match(r"text/|application/xhtml", media) else None
    if payload is not None:
        named = CHARSET.search(media.encode("latin-1")) or CHARSET.search(payload[:2048])
        charset = named[1].decode("latin-1").lower() if named else "utf-8"
        try:
            text = payload.decode(charset, "replace")
        except (LookupError, UnicodeError):
            text, charset = payload.decode("utf-8", "replace"), "utf-8"
        text = text if media.startswith("text/plain") else plain_text(text)
    return (
        int(status[1]) if status else None,
        [{"name": name, "value": value} for name, value in headers],
        charset,
        sha1_digest(block),
        sha1_digest(body if sent is None else sent),
        text,
    )


def _read_responses(block: Column) -> Column:
    names = [part.split(" ")[0] for part in READ.split(", ")]

    @F.pandas_udf(READ)
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            yield pd.DataFrame([read_response(b) for b in blocks], columns=names)

    return read(block)


def _record_id(kind: Column, source: Column) -> Column:
    """A record id that stays the same when a response is converted again."""
    digest = F.md5(F.concat_ws(" ", kind, source))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _header_fields(headers: Column, prefix: str) -> Column:
    """One line for each (name, value) that has both."""
    line = lambda h: F.concat(F.lit(prefix), F.lower(h["name"]), F.lit(": "), h["value"], F.lit("\r\n"))
    return F.array_join(F.transform(headers, line), "")


def _named(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name; null if it has none."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses``, one row each.

    ``responses`` has (record_id, target_uri, warc_date, block): the record's
    id as written in its header, the URI, the date as text, and the bytes of
    the HTTP response.  A column ``warc_headers`` may hold the other headers of
    the response's record, as an array of (name, value): the metadata record
    repeats them, and the digests they state stand in place of computed ones.
    More columns are ignored.  A block that is no HTTP response, or null, gives
    a metadata record with its digests alone; a text that can't be unpacked
    gives no conversion record.  Texts are converted whole, however long.
    Repeated rows give repeated records, and no rows give none.

    Returns warc_type, record_id, refers_to, target_uri, warc_date,
    content_type, block_digest, source_digest (of the response's payload) and
    block, the record's text.
    """
    known = F.col("warc_headers") if "warc_headers" in responses.columns else F.array().cast("array<struct<name:string,value:string>>")
    read = responses.select("record_id", "target_uri", "warc_date", known.alias("known"), _read_responses(F.col("block")).alias("r"))
    digest = lambda part: F.coalesce(_named(F.col("known"), f"warc-{part}-digest"), F.col(f"r.{part}_digest"))
    field = lambda name, value: F.concat(F.lit(name), F.lit(": "), value.cast("string"), F.lit("\r\n"))
    about = F.concat(
        F.coalesce(field("http-status", F.col("r.status")), F.lit("")),
        F.coalesce(field("charset", F.col("r.charset")), F.lit("")),
        field("source-block-digest", digest("block")),
        field("source-payload-digest", digest("payload")),
        F.coalesce(_header_fields(F.col("known"), "source-"), F.lit("")),
        _header_fields(F.col("r.http_headers"), "http-header-"),
    )
    kinds = F.array(
        F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("content_type"), about.alias("block")),
        F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("r.text").alias("block")),
    )
    records = read.select("*", F.explode(F.filter(kinds, lambda k: k.block.isNotNull())).alias("new"))
    return records.select(
        "new.warc_type",
        _record_id(F.col("new.warc_type"), F.col("record_id")).alias("record_id"),
        F.col("record_id").alias("refers_to"),
        "target_uri",
        "warc_date",
        "new.content_type",
        F.concat(F.lit("sha256:"), F.sha2(F.col("new.block").cast("binary"), 256)).alias("block_digest"),
        digest("payload").alias("source_digest"),
        "new.block",
    )


def write_records(records: DataFrame, folder: str) -> None:
    """Write records as WARC 1.1 files, one per partition.

    A record ends with two line breaks, which is what the text writer puts
    between rows, so the files need no other step.
    """
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("warc_type")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-Date", F.col("warc_date")),
        line("WARC-Block-Digest", F.col("block_digest")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
    )
    records.select(F.concat(header, "block").alias("value")).write.option("lineSep", "\r\n\r\n").text(folder)
