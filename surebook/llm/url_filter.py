"""URL allowlist and blocklist filtering as a sort-merge range join, using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains: ``net.example.`` prefixes ``net.example.www.``.
Keys with a given prefix form an interval, and these intervals are nested or disjoint, never partially overlapping.
Rules and URLs are therefore sorted together, and a sweep-line pass maintains a stack of active rules. The first pass
matches each URL to the rule hosts that cover it, and the second matches it to the path prefixes for those hosts.

The rules table can be any size, as it is never collected or broadcast.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    expr,
    inline,
    last,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from surebook.operators.joins import Lookup
from surebook.operators.skew import RangeSlices
from surebook.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_AND_FINAL_DOT = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
# Range boundaries are sampled from keys truncated to this length. The choice of boundaries never affects the result.
_TRUNCATION_LENGTH = 300
_MIN_SALT = -(2**63)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, the matching ``rule`` and the ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path; a null path is treated as empty. Precedence is longest rule, then longest host, then
    block over allow. Rules without a host or a verdict are ignored. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    The host is parsed after the first ``://``, with A-Z lowercased. ``bare_hosts`` also strips the user info, port
    and trailing dot. Host and path are empty if the URL is null or has no ``://``.
    All rows are preserved, including duplicates, and existing columns with the four output names are overwritten.
    Either input may be empty.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = regexp_replace(host, _USER_PORT_AND_FINAL_DOT, "") if bare_hosts else host
    parsed_df = pages.select(
        struct("*").alias("record"),
        _lowercase_host(host).alias("host"),
        path.alias("path"),
    )
    verdicts_df = _resolve_rules(
        materialize(parsed_df.select("host", "path").distinct()),
        materialize(_normalise_rules(rules)),
    )
    classified_df = (
        Lookup(materialize(verdicts_df), ["host", "path"])
        .join(parsed_df)
        .fillna({"verdict": default})
    )
    record = col("record")
    for name in ("host", "path", "rule", "verdict"):
        record = record.withField(name, col(name))
    return classified_df.select(record.alias("record")).select("record.*")


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows with an allowed URL, unchanged. Adding a port or user info to a URL cannot bypass a rule."""
    classified_df = classify_urls(
        pages.select("url", struct("*").alias("page")), rules, default, bare_hosts=True
    )
    return classified_df.filter(col("verdict") == ALLOW).select("page.*")


def _lowercase_host(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & col("host").rlike(r"\A[^/]+\z")
    )
    grouped = valid_rules.groupBy(
        _lowercase_host(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    return grouped.agg(F.max("verdict").alias("verdict"))


def _resolve_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence matching rule for each host and path, omitting those with no match."""
    host_key = _reverse_host(col("host"))
    rule_hosts = rules.select(host_key.alias("key"), host_key.alias("entry")).distinct()
    host_matches = _match_prefixes(urls.withColumn("key", host_key), rule_hosts)

    probes = host_matches.select("host", "path", explode("stack").alias("listed"))
    probes = materialize(
        probes.select("host", "path", concat_ws("/", "listed", "path").alias("key"))
    )
    rule = concat("host", "path")
    ranked_rule = struct(
        length(rule).alias("length"),
        length("host").alias("depth"),
        rule.alias("rule"),
        "verdict",
    )
    rule_matches = _match_prefixes(
        probes,
        rules.select(
            concat_ws("/", host_key, "path").alias("key"), ranked_rule.alias("entry")
        ),
    )
    best_matches = rule_matches.groupBy("host", "path").agg(
        F.max(element_at("stack", -1)).alias("winner")
    )
    return best_matches.select("host", "path", "winner.rule", "winner.verdict")


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``host``, ``path`` and matching prefix entries of each probe whose ``key`` starts with a prefix key.

    The entries are in ``stack``, shortest prefix first. Keys are range-partitioned into slices of roughly equal size,
    and salted so that a skewed key can span slices. Each prefix's open and close events are replicated to every slice
    its interval overlaps, so the slices can be processed independently.
    """
    probes = probes.withColumn("spread", xxhash64("host", "path"))
    key, min_salt = col("key"), lit(_MIN_SALT)
    keys = probes.select("key", "spread").union(prefixes.select("key", min_salt))
    slices = RangeSlices(keys.withColumn("key", left(key, lit(_TRUNCATION_LENGTH))))

    # The byte 0xFF never occurs in valid UTF-8, so this sorts after every key that starts with the prefix.
    upper_bound = concat(key, expr("string(X'FF')"))
    slice_ids = sequence(
        slices.number(key, min_salt), slices.number(upper_bound, min_salt)
    )
    replicated_prefixes = prefixes.withColumn("slice", explode(slice_ids))
    endpoints = (
        struct(bound.alias("key"), lit(step).alias("step"))
        for bound, step in ((key, 1), (upper_bound, -1))
    )
    boundary_events = replicated_prefixes.select(
        "slice", "entry", inline(array(*endpoints))
    )
    probe_events = probes.withColumns(
        {"slice": slices.number(key, col("spread")), "step": lit(0)}
    ).drop("spread")

    running_window = (
        Window.partitionBy("slice")
        .orderBy("key", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = F.sum("step").over(running_window).cast("int")
    max_height = (
        boundary_events.select(height.alias("height")).agg(F.max("height")).first()[0]
        or 1
    )
    events = boundary_events.unionByName(
        probe_events, allowMissingColumns=True
    ).withColumn("height", height)
    last_pushed = [
        last(
            when((col("step") == 1) & (col("height") == level), col("entry")), True
        ).over(running_window)
        for level in range(1, max_height + 1)
    ]
    events_with_stack = events.withColumn(
        "stack", F.slice(array(*last_pushed), 1, col("height"))
    )
    return events_with_stack.filter("step = 0 AND height > 0").select(
        "host", "path", "stack"
    )
