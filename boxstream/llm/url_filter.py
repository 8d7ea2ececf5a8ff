"""Check fetched pages against block lists as they stood at the time of the fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstream.llm.common import cut_lineage, rows_that_may_match

_URL = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)(?::\d*)?(/[^?#]*)?"


def url_patterns(url: Column) -> Column:
    """All list patterns that cover a URL.

    These are its host, the domains above it that have a dot, and the host with
    each leading part of the path: 'm.a.org', 'a.org', 'm.a.org/x', 'm.a.org/x/y'.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    names = F.split(host, r"\.")
    folders = F.filter(F.split(F.regexp_extract(url, _URL, 2), "/"), lambda part: part != "")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(names) - 1, F.lit(1))), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    paths = F.when(
        F.size(folders) > 0,
        F.transform(F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, 1, i), "/"))),
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each pattern was listed: pattern and its intervals (since, until), until null if still listed.

    `entries` has pattern, listed (true: added, false: removed) and dated. Of
    entries for one pattern and time, a removal counts. Entries with a null
    are left out. Capitals count in a pattern's path, but not in its host.
    """
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.lower(host), F.substr("pattern", F.length(host) + 1))
    changes = entries.where("pattern IS NOT NULL AND listed IS NOT NULL AND dated IS NOT NULL")
    changes = changes.groupBy(pattern.alias("pattern"), F.col("dated").alias("since")).agg(F.min("listed").alias("listed"))
    until = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return changes.withColumn("until", until).where("listed").groupBy("pattern").agg(F.collect_list(F.struct("since", "until")).alias("intervals"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which captures were on a list when they were fetched: one row per capture.

    `captures` has page_id, url and fetched_at. Result: these, blocked, and
    patterns, the sorted list entries that covered the URL at that time. A
    capture without a usable URL or time is not blocked; repeated rows each get
    their result; an entry counts from its own time on and until just before the
    one that removes it. Other columns are ignored.

    Each pattern's intervals are one row, so the join adds no rows however
    often a pattern was listed, and only patterns that may be listed are
    shuffled.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    listed = cut_lineage(validity_intervals(entries))
    asked = captures.where("fetched_at IS NOT NULL").select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    likely = rows_that_may_match(asked, F.col("pattern"), listed.select("pattern")).distinct()
    active = F.exists("intervals", lambda i: (i["since"] <= F.col("fetched_at")) & (i["until"].isNull() | (F.col("fetched_at") < i["until"])))
    found = likely.join(listed, "pattern").where(active).groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("pattern")).alias("patterns"))
    nothing = F.array().cast("array<string>")
    return captures.join(found, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("patterns").isNotNull().alias("blocked"), F.coalesce("patterns", nothing).alias("patterns")
    )
