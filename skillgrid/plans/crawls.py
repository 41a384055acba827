"""What the crawls themselves tell: whether a parser broke, and how long postings stay up."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.functions import numeric as N
from skillgrid.operators.merge import ARRIVAL, NATURAL_KEY
from skillgrid.operators.normalize import normalize_postings
from skillgrid.sources.feed import FIELDS, parse_records, resolve_aliases

DAY_MICROS = 86_400_000_000


def crawl_health(feed: DataFrame, max_drop: float = 0.2) -> DataFrame:
    """One row per source, UTC day and field: how often the field is filled, and an alert if that fell.

    The usual share is the median of the source's three crawl days before, null
    while there are fewer.  A share that lies more than ``max_drop`` below it
    raises the alert.  Records that are no JSON object fill no field.  All
    fields are counted in one pass; what follows handles one row per crawl day.
    """
    records = resolve_aliases(parse_records(feed))
    filled = [F.count_if(F.col("is_object") & F.col("f")[name].isNotNull()).alias(name) for name in FIELDS]
    days = records.groupBy("source_name", N.utc_date(F.col("collected_at")).alias("day"))
    counts = days.agg(F.count(F.lit(1)).alias("records"), *filled)
    fields = counts.unpivot(["source_name", "day", "records"], FIELDS, "field", "filled")

    # Four decimals, held exactly, so that a drop of just max_drop is none.
    shares = fields.withColumn("share", N.share("filled", "records").cast("decimal(5,4)"))
    by_day = Window.partitionBy("source_name", "field").orderBy("day")
    before = F.array(*[F.lag("share", n).over(by_day) for n in (1, 2, 3)])
    usual = F.when(F.lag("share", 3).over(by_day).isNotNull(), F.sort_array(before)[1])
    fell = F.col("share") < F.col("usual") - F.lit(Decimal(str(max_drop)))
    return shares.withColumn("usual", usual).select(
        "source_name",
        "day",
        "field",
        "records",
        F.col("share").cast("double").alias("filled_share"),
        F.col("usual").cast("double").alias("usual_share"),
        F.coalesce(fell, F.lit(False)).alias("alert"),
    )


def posting_lifetimes(feed: DataFrame, grace: timedelta = timedelta(days=30)) -> DataFrame:
    """How long the postings of each role stay up: a Kaplan-Meier estimate by whole days.

    A posting has ended once its source was crawled more than ``grace`` after
    the posting's last record; until then it is open, and counts as at risk up
    to the age it has reached.  Records shrink to one row per posting map-side,
    and postings to one row per role and age before any ordering.
    """
    postings = normalize_postings(feed).groupBy(*NATURAL_KEY).agg(
        F.min("collected_at").alias("first"),
        F.max("collected_at").alias("last"),
        F.max_by("role.code", F.struct(*ARRIVAL)).alias("role_code"),
    )
    crawled = feed.groupBy(F.col("source_name").alias("source")).agg(F.max("collected_at").alias("crawled"))
    aged = postings.join(F.broadcast(crawled), F.col("source_name").eqNullSafe(F.col("source"))).select(
        "role_code",
        F.floor((F.unix_micros("last") - F.unix_micros("first")) / F.lit(DAY_MICROS)).alias("day"),
        (F.col("last") + F.lit(grace) < F.col("crawled")).alias("has_ended"),
    )
    ages = aged.groupBy("role_code", "day").agg(F.count(F.lit(1)).alias("postings"), F.count_if("has_ended").alias("ended"))
    by_age = Window.partitionBy("role_code").orderBy("day")
    at_risk = F.sum("postings").over(Window.partitionBy("role_code").orderBy(F.col("day").desc()))
    stay = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_age)
    return (
        ages.withColumn("at_risk", at_risk)
        .withColumn("survival", stay)
        .filter("ended > 0")
        .select("role_code", "day", "at_risk", "ended", "survival")
    )
