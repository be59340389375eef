"""Point-in-time URL filtering against the blocklists and allowlists in effect when each page was fetched.

A pattern is a host, optionally followed by a path. It also matches the host's subdomains and everything
below the path, on whole label and segment boundaries. Scheme, credentials, port, query and fragment
are ignored, and hosts are case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    size,
    split,
    struct,
    trim,
    zeroifnull,
)

from earshot.functions.arrays import indices
from earshot.llm.ordering import with_prefix_extremum, number_duplicates
from earshot.llm.staging import stage, stage_with_metrics
from earshot.operators.skew import lookup

# Supported actions, from lowest to highest tie-breaking precedence.
ACTIONS = ("remove", "allow", "block")

# Scheme and credentials, the host (group 1), the port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/:?#\s]*)[^/?#]*([^?#\s]*)"
_ENTRY_KEYS = ["list_name", "pattern"]


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    labels = array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )
    segments = array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")
    return df.withColumns({"labels": labels, "segments": segments}).filter(
        size("labels") > 0
    )


def _pattern(n_labels: Column, n_segments: Column) -> Column:
    """Build a pattern from the last `n_labels` host labels and the first `n_segments` path segments."""
    return concat_ws(
        "/",
        array_join(F.slice("labels", -n_labels, n_labels), "."),
        F.slice("segments", 1, n_segments),
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert `list_name, pattern, action, dated_at, expires_at` entries into validity intervals.

    An entry is valid from its date (inclusive) until it expires or is superseded by the next entry for
    the same list and pattern (exclusive). A null date or expiry is open-ended, and a null list name is
    treated as a separate list. Entries without a host or an action in `ACTIONS` are dropped. Ties on
    date are broken by action precedence, then by latest expiry, so duplicates have no effect.

    Returns:
        `list_name, pattern, action, valid_from, valid_to`. Intervals do not overlap within a list and pattern.
    """
    parsed = _with_url_parts(
        entries.select(*_ENTRY_KEYS, "action", "dated_at", "expires_at"), "pattern"
    )
    action = lower(trim("action"))
    precedence = struct(
        array_position(lit(list(ACTIONS)), action).alias("strength"),
        isnull("expires_at").alias("endless"),
        col("expires_at").cast("timestamp").alias("expires_at"),
        action.alias("action"),
    )
    pattern = _pattern(size("labels"), size("segments"))
    valid_from = col("dated_at").cast("timestamp")
    grouped = parsed.filter(action.isin(*ACTIONS)).groupBy(
        "list_name", pattern.alias("pattern"), valid_from.alias("valid_from")
    )
    changes = grouped.agg(F.max(precedence).alias("claim"))
    history = with_prefix_extremum(
        changes, _ENTRY_KEYS, [desc("valid_from")], F.min, "valid_from", "superseded_at"
    )
    valid_to = least("superseded_at", "claim.expires_at").alias("valid_to")
    intervals = history.select(*_ENTRY_KEYS, "claim.action", "valid_from", valid_to)
    return intervals.filter(
        "action != 'remove' AND coalesce(valid_from < valid_to, true)"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each `page_id, url, fetched_at` capture against the `entries` active at its fetch time.

    The entry with the most host labels takes precedence. Ties are broken by longest path, then block
    over allow, then the list name that sorts last. A capture without a host or fetch time matches no
    entry and is not blocked. Duplicate rows and rows with null ids are classified individually.

    The as-of join unions captures and intervals into one timeline per pattern to avoid row explosion.
    Very large timelines are range-partitioned by time.

    Returns:
        The captures with `blocked`, `n_active` (the number of active matching entries), and the top
        entry's `list_name, pattern, action, valid_from, valid_to`, which are null if nothing matches.
    """
    captures = stage(
        number_duplicates(captures.select("page_id", "url", "fetched_at"), "page_id")[
            0
        ],
        "captures",
    )
    intervals, max_depths = stage_with_metrics(
        _with_url_parts(build_validity_intervals(entries), "pattern"),
        "intervals",
        labels=zeroifnull(F.max(size("labels"))),
        segments=zeroifnull(F.max(size("segments"))),
    )
    capture_key = struct("page_id", "copy").alias("capture")
    probes = (
        _with_url_parts(captures.filter("fetched_at IS NOT NULL"), "url")
        .withColumn(
            "host_depth",
            explode(indices(least(size("labels"), lit(max_depths["labels"])))),
        )
        .withColumn(
            "path_depth",
            explode(indices(least(size("segments"), lit(max_depths["segments"])) + 1)),
        )
        .withColumn("pattern", _pattern(col("host_depth") + 1, col("path_depth")))
        .select(
            "pattern",
            col("fetched_at").cast("timestamp").alias("at"),
            capture_key,
            "host_depth",
            "path_depth",
        )
    )
    matched = lookup(
        probes,
        stage(intervals.select(*_ENTRY_KEYS).distinct(), "listings"),
        "pattern",
        "inner",
        rescan=True,
    )
    interval = struct("valid_from", "valid_to", "action").alias("interval")
    interval_starts = intervals.select(
        *_ENTRY_KEYS, col("valid_from").alias("at"), interval
    )
    # Interval starts have a null `capture`, so they sort before captures with the same timestamp.
    timeline = matched.unionByName(interval_starts, allowMissingColumns=True)
    as_of = with_prefix_extremum(
        timeline, _ENTRY_KEYS, ["at", "capture"], F.max, "interval", "latest"
    )
    active = as_of.filter(
        "capture IS NOT NULL AND latest IS NOT NULL AND coalesce(at < latest.valid_to, true)"
    )
    is_block = (col("latest.action") == "block").alias("blocks")
    precedence = struct("host_depth", "path_depth", is_block, *_ENTRY_KEYS, "latest")
    best_matches = active.groupBy("capture").agg(
        F.max(precedence).alias("ruling"), count("*").alias("n_active")
    )
    return (
        captures.withColumn("capture", capture_key)
        .join(best_matches, "capture", "left")
        .select(
            "page_id",
            "url",
            "fetched_at",
            coalesce("ruling.blocks", lit(False)).alias("blocked"),
            zeroifnull("n_active").alias("n_active"),
            *(
                f"ruling.{name}"
                for name in (
                    *_ENTRY_KEYS,
                    "latest.action",
                    "latest.valid_from",
                    "latest.valid_to",
                )
            ),
        )
    )
