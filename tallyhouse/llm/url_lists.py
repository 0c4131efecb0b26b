"""Point-in-time matching of web captures against URL blocklists and allowlists, as of each page's fetch time.

A list **entry** has ``list_name``, ``pattern``, ``action`` and ``effective_at``. The action is ``block``, ``allow`` or
``remove``, and applies until the same list's next entry for that pattern. A **pattern** is a host, which also matches
its subdomains, optionally followed by a path, which also matches its subpaths. All processing runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    elt,
    explode,
    expr,
    flatten,
    lead,
    least,
    lit,
    log2,
    lower,
    regexp_extract,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    trim,
    unix_micros,
    when,
)

from tallyhouse.functions.times import micros_between, timestamp_literal
from tallyhouse.llm.frames import left_join_by_key, digest, workspace
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# In precedence order, for ties between entries with the same pattern and time or between equally specific patterns.
ACTIONS = ("block", "allow", "remove")

# Captures the host (group 1) and path (group 2), ignoring the scheme, user info, port, query and fragment.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*)?"
_IP_HOST_PATTERN = r"^(\[.*|[0-9.]+)$"
_EPOCH = "1970-01-01"
# Sentinel for open-ended intervals, in epoch microseconds (later than the year 9999).
_OPEN_END_MICROS = 1 << 58


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``(list_name, pattern, action, valid_from, valid_to)`` for each interval in which a pattern is listed.

    ``valid_to`` is exclusive, and null for open-ended intervals. Timestamps are in UTC, and naive ones are assumed to
    be UTC. Patterns are normalised like URLs. Entries without a host, a timestamp or a known action are ignored, and
    the rest are deduplicated. A null ``list_name`` is treated as its own list.
    """
    action_rank = array_position(array(*map(lit, ACTIONS)), lower(trim("action")))
    pattern = concat_ws("/", _extract_host(col("pattern")), _path(col("pattern")))
    parsed_entries = entries.filter(_extract_host(col("pattern")) != "").select(
        "list_name",
        pattern.alias("pattern"),
        action_rank.alias("rank"),
        _to_epoch_micros(entries, "effective_at").alias("since"),
    )
    valid_entries = parsed_entries.filter("rank > 0 AND since IS NOT NULL")
    changes = valid_entries.groupBy("list_name", "pattern", "since").agg(
        F.min("rank").alias("rank")
    )

    # Find the next change within a period of about an hour, falling back to a window over one row per period.
    # This avoids skew: a frequently changing pattern's full history is never sorted in a single task.
    period = shiftright("since", 32).alias("period")
    changes = changes.select(
        struct("list_name", "pattern").alias("rule"), period, "since", "rank"
    )
    periods = changes.groupBy("rule", "period").agg(F.min("since").alias("first"))
    next_periods = periods.withColumn(
        "first", lead("first").over(Window.partitionBy("rule").orderBy("period"))
    )
    local_intervals = changes.withColumn(
        "until",
        lead("since").over(Window.partitionBy("rule", "period").orderBy("since")),
    )
    intervals = local_intervals.join(next_periods, ["rule", "period"]).select(
        "rule.*",
        elt(col("rank").cast("int"), *map(lit, ACTIONS)).alias("action"),
        _from_epoch_micros(col("since")).alias("valid_from"),
        _from_epoch_micros(coalesce("until", "first")).alias("valid_to"),
    )
    return intervals.filter(col("action") != "remove")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag to each capture, based on the entries in effect for its ``url`` as of ``fetched_at``.

    If several patterns match, precedence goes to the longest host, then the longest path, then block over allow, then
    the first list by name. ``list_name``, ``pattern`` and ``listed_at`` identify the selected entry. Matching ignores
    the scheme, user info, port, query, fragment and host case.

    A capture with a null or unparseable URL or timestamp matches nothing and is not blocked. Every input row is
    returned exactly once, including duplicates, regardless of its other columns. With no entries, nothing is blocked.
    """
    fetched_micros = _to_epoch_micros(captures, "fetched_at")
    join_key = digest(fetched_micros, col("url"))
    with workspace(captures.sparkSession) as materialize_result:
        bucketed_intervals = materialize(_bucket_intervals(validity_intervals(entries)))
        max_sizes = bucketed_intervals.agg(F.max("labels"), F.max("depth")).first()
        host = _host_labels(col("url")).alias("host")
        path = _path(col("url")).alias("path")
        parsed_captures = captures.select(
            join_key.alias("key"), fetched_micros.alias("at"), host, path
        )
        candidate_patterns = _covering_patterns(
            col("host"), col("path"), max_sizes[0] or 1, max_sizes[1] or 0
        )
        probes = parsed_captures.select(
            "key", "at", explode(candidate_patterns).alias("pattern")
        )
        levels = materialize(
            bucketed_intervals.groupBy("pattern").agg(
                collect_set("level").alias("levels")
            )
        )
        matched_probes = lookup_join(probes, levels, "pattern").withColumn(
            "level", explode("levels")
        )
        candidates = lookup_join(
            matched_probes.withColumn("block", expr("shiftright(at, level)")),
            bucketed_intervals,
            ["pattern", "level", "block"],
        )
        is_blocked = col("action") == "block"
        decision = struct(
            "list_name",
            "pattern",
            col("valid_from").alias("listed_at"),
            is_blocked.alias("blocked"),
        )
        sort_key = struct(
            -col("labels"), -col("depth"), ~is_blocked, decision.alias("verdict")
        )
        best_matches = (
            candidates.filter("since <= at AND at < until")
            .groupBy("key")
            .agg(F.min(sort_key).alias("best"))
        )
        decisions = materialize_result(best_matches.select("key", "best.verdict.*"))
    return left_join_by_key(captures, join_key, decisions).withColumn(
        "blocked", coalesce("blocked", lit(False))
    )


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the one or two time buckets it overlaps, with the bucket size scaled to its length.

    A bucket (the ``block`` column) spans 2 ** ``level`` microseconds, and levels are multiples of 6. This turns the
    as-of join into an equi-join in which a capture matches at most 65 intervals per list and level, even for a host
    with a long change history.
    """
    start_micros = _to_epoch_micros(intervals, "valid_from")
    end_micros = coalesce(
        _to_epoch_micros(intervals, "valid_to"), lit(_OPEN_END_MICROS)
    )
    with_levels = intervals.withColumns(
        {
            "since": start_micros,
            "until": end_micros,
            "level": (6 * ceil(log2(end_micros - start_micros) / 6)).cast("int"),
            "labels": size(_host_labels(col("pattern"))),
            "depth": size(_path(col("pattern"))),
        }
    )
    buckets = expr("sequence(shiftright(since, level), shiftright(until - 1, level))")
    return with_levels.withColumn("block", explode(buckets))


def _covering_patterns(
    host_labels: Column, path: Column, max_labels: int, max_depth: int
) -> Column:
    """Return every pattern that matches a URL, up to ``max_labels`` host labels and ``max_depth`` path segments."""
    suffix_lengths = sequence(lit(1), least(size(host_labels), lit(max_labels)))
    depths = sequence(lit(0), least(size(path), lit(max_depth)))

    def build_patterns(suffix_length: Column) -> Column:
        host = concat_ws(".", F.slice(host_labels, -suffix_length, suffix_length))
        return transform(
            depths, lambda depth: concat_ws("/", host, F.slice(path, 1, depth))
        )

    return flatten(transform(suffix_lengths, build_patterns))


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))


def _host_labels(url: Column) -> Column:
    """Split the URL's host into DNS labels. An IP address is treated as a single label."""
    host = _extract_host(url)
    return when(host.rlike(_IP_HOST_PATTERN), array(host)).otherwise(split(host, r"\."))


def _path(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _to_epoch_micros(df: DataFrame, name: str) -> Column:
    if df.select(name).dtypes[0][1] == "timestamp":
        return unix_micros(name)
    return micros_between(
        timestamp_literal(_EPOCH), col(name).try_cast("timestamp_ntz")
    )


def _from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal(_EPOCH) + micros.cast("decimal(19,0)") * expr(
        "INTERVAL 1 MICROSECOND"
    )
