"""Judge captured URLs by the block lists that were in force when they were fetched.

List entries are dated: each adds a host to a category or removes it. Between
one entry and the next for the same host and category lies a validity interval;
a capture is matched with the interval that holds its fetch time. An entry for
a host covers its subdomains. Built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host name in lower case without user, port, trailing dot or leading
    ``www.``; NULL where a URL has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(host, r"^www\.|\.+$", ""), F.lit(""))


def host_and_parents(host: Column) -> Column:
    """``a.b.c`` as [a.b.c, b.c, c]."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def listing_intervals(entries: DataFrame) -> DataFrame:
    """host, category, valid_from, valid_to (exclusive, NULL: still valid) of
    dated entries (host, category, listed_at, blocked). Of entries with one
    date a removal wins; repeated entries count once. Entries without host or
    date count for nothing."""
    known = entries.select(F.lower("host").alias("host"), "category", "listed_at", "blocked").where(
        F.col("host").isNotNull() & F.col("listed_at").isNotNull()
    )
    dated = known.groupBy("host", "category", "listed_at").agg(F.min(F.coalesce("blocked", F.lit(False))).alias("blocked"))
    later = Window.partitionBy("host", "category").orderBy("listed_at")
    return dated.select(
        "host", "category", F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(later).alias("valid_to"), "blocked"
    ).where("blocked").drop("blocked")


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """One row per ``key`` and fetch time of ``captures`` (key, url, fetched_at):
    ``blocked``, the categories in force then and the longest listed host.
    A capture without host or fetch time is not blocked."""
    rows = captures.select(F.col(key).alias("_key"), "url", "fetched_at").withColumn("host", url_host(F.col("url")))
    # Hosts repeat in captures: each host and time is looked up once.
    asked = rows.where("host is not null and fetched_at is not null").groupBy("host", "fetched_at").agg(F.count("*").alias("n"))
    asked = asked.select("host", "fetched_at", F.explode(host_and_parents(F.col("host"))).alias("listed"))
    lists = listing_intervals(entries).withColumnRenamed("host", "listed")
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (
        asked.join(lists, "listed").where(in_force).groupBy("host", "fetched_at")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"), F.max_by("listed", F.length("listed")).alias("listed_host"))
    )
    return rows.join(hits, ["host", "fetched_at"], "left").select(
        F.col("_key").alias(key), "url", "fetched_at", F.col("listed_host").isNotNull().alias("blocked"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"), "listed_host",
    )
