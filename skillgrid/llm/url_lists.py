"""Judging captured URLs by the filter lists that were in force when they were fetched.

Lists change: entries are added and taken off again.  Their dated history
becomes validity intervals, and each capture is joined to the intervals that
its URL falls under and its fetch time falls into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOST = r"(?i)^\s*[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/:?#\s]*)"
PLACE = r"(?i)^\s*[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?(?:\[[^\]]*\]|[^/:?#\s]*)(?::\d*)?(/[^?#\s]*)"


def url_patterns(url: Column) -> Column:
    """What an entry may say to cover a URL: its host, each parent domain, or host and exact path.

    The path counts without a final slash, query and fragment.  Texts that
    are no URLs have no patterns.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_replace(F.regexp_extract(url, PLACE, 1), "/+$", "")
    exact = F.when(path != "", F.array(F.concat(host, path))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, exact))).otherwise(F.array().cast("array<string>"))


def validity_intervals(history: DataFrame) -> DataFrame:
    """When each pattern was on each list: list_name, pattern, valid_from, valid_until (null: still on it).

    ``history`` has (list_name, pattern, listed, changed_at), where ``listed``
    tells whether the pattern was put on the list or taken off.  Of several
    changes at one time, being listed wins.  Changes that change nothing are
    passed over, and rows with a null in any of these columns are ignored.
    As in URLs, case counts in a pattern's path but not in its host.
    """
    columns = ["list_name", "pattern", "listed", "changed_at"]
    own = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    pattern = F.concat(F.lower(F.regexp_extract("pattern", "^[^/]*", 0)), F.regexp_extract("pattern", "(?s)/.*", 0))
    return (
        history.select(*columns)
        .dropna(subset=columns)
        .groupBy("list_name", pattern.alias("pattern"), "changed_at")
        .agg(F.max("listed").alias("listed"))
        .filter(F.col("pattern") != "")
        .withColumn("before", F.lag("listed", 1, False).over(own))
        .filter(F.col("listed") != F.col("before"))
        .withColumn("valid_until", F.lead("changed_at").over(own))
        .filter("listed")
        .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_until")
    )


def judge_captures(captures: DataFrame, history: DataFrame) -> DataFrame:
    """Each capture with the entries in force at its fetch time: capture_id, url, fetched_at, blocked, entries.

    ``captures`` has (capture_id, url, fetched_at) and may have more columns,
    which are ignored.  ``entries`` lists ``list_name:pattern`` in order.
    Captures without a URL or a fetch time fall under no entry.  Repeated
    rows are judged once.
    """
    keys = ["capture_id", "url", "fetched_at"]
    rows = captures.select(*keys)
    asked = rows.select("*", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    active = validity_intervals(history)
    hits = (
        asked.join(active, "pattern")
        .filter((F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until"))))
        .select(*keys, F.concat_ws(":", "list_name", "pattern").alias("entry"))
    )
    return (
        rows.withColumn("entry", F.lit(None).cast("string"))
        .unionByName(hits)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("entry")).alias("entries"))
        .select(*keys, (F.size("entries") > 0).alias("blocked"), "entries")
    )
