"""URL filter lists over time: each capture is judged by the entries active when it was fetched.

Dated list entries become validity intervals, one per run between an entry's listing and its
removal.  A capture looks up its host, each parent domain and each leading part of its path in the
list of their time: an equality join on the pattern with the fetch time inside the interval.  Both
sides of that join may be split by Spark where one host holds a large share of the captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals: ``pattern``, ``list_name``, ``valid_from``, ``valid_to`` (excluded, null while active).

    ``entries`` needs ``pattern`` (a host or a host with the start of a path), ``list_name``, ``changed_at`` and
    ``listed`` (true: added, false: removed).  Repeated statements change nothing.  Of contrary ones at the same
    time, the removal counts.  Rows with a null in any of these are ignored.  Hosts match in any case, paths in their own.
    """
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.lower(host), F.substring(F.col("pattern"), F.length(host) + 1, F.length("pattern")))
    rows = entries.select(pattern.alias("pattern"), "list_name", "changed_at", "listed").dropna()
    rows = rows.groupBy("pattern", "list_name", "changed_at").agg(F.min("listed").alias("listed"))
    over_time = Window.partitionBy("pattern", "list_name").orderBy("changed_at")
    changes = rows.withColumn("_was", F.lag("listed", 1, False).over(over_time)).where("listed <> _was")
    return changes.withColumn("valid_to", F.lead("changed_at").over(over_time)).where("listed").select(
        "pattern", "list_name", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def _parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case without port or user, and path with its leading slash."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^([^/?#]*)", 1), r"^.*@|:\d*$|\.$", ""))
    return host, F.regexp_extract(bare, r"^[^/?#]*(/[^?#]*)", 1)


def patterns(url: Column) -> Column:
    """Patterns that match a URL: its host, the parent domains of two labels or more, and the host with each leading run of path segments."""
    host, path = _parts(url)
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(steps, lambda s, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, folders)))


def judge(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """Judge every capture by the list entries active at its fetch time.

    ``captures`` needs ``key`` (unique), ``url`` and ``fetched_at``.  One row per capture: ``key``, ``fetched_at``,
    ``blocked``, and of the matching entry ``pattern``, ``list_name``, ``valid_from`` and ``valid_to``.  Of several, the
    longest pattern counts, then the earliest entry, then the first list by name.  A capture without a URL, a host
    or a fetch time matches nothing.
    """
    rows = captures.select(F.col(key), F.col("fetched_at"), patterns(F.col("url")).alias("_patterns"))
    asked = rows.select(key, "fetched_at", F.explode("_patterns").alias("pattern"))
    active = asked.join(validity(entries), "pattern").where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    rank = F.struct(-F.length("pattern"), "valid_from", "list_name", "pattern")
    best = active.groupBy(key).agg(F.min_by(F.struct("pattern", "list_name", "valid_from", "valid_to"), rank).alias("_entry"))
    return rows.drop("_patterns").join(best, key, "left").select(key, "fetched_at", F.col("_entry").isNotNull().alias("blocked"), "_entry.*")
