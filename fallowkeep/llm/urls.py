"""URL allowlists and blocklists as a sort-merge range join, using only built-in Spark operators.

A host's key is its labels reversed, so it starts with the key of every parent domain. Keys that
share a prefix form one interval, and any two such intervals are nested or disjoint. Rules and URLs
are therefore sorted together, and a sweep line tracks the stack of intervals open at each URL.

A rule matches on both host and path, which takes two sweeps: the first finds the rule hosts that
match a URL's host, the second the matching paths under each. The rule list can be of any size.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallowkeep.functions.columns import named
from fallowkeep.llm.rows import columns_by_name, restored, to_working_frame
from fallowkeep.llm.scans import prefix_scan
from fallowkeep.operators.skew import lookup_join
from fallowkeep.sources.scratch import Materialized, settled

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Separates the host key from the path. Neither can contain this character.
_HOST_PATH_SEPARATOR = "#"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for ``filter_urls`` from a short list of (verdict, host, path)."""
    rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1, numPartitions=1).select(
        F.explode(rules_array).alias("rule")
    )
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def filter_urls(
    pages_df: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, including any
    port, with ASCII letters lowercased. The path runs from there to ``?`` or ``#``. Both are empty
    for a null URL or one without ``://``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Duplicate rows are preserved, and each gets a verdict.

    Args:
        rules: Has columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
            subdomains if its path is a prefix of the URL's. An empty host matches all hosts, a null
            path is treated as empty, and a rule with a null host or verdict is ignored. The longest
            rule takes precedence, then the one with the longer host, then "block" over "allow".
    """
    url = F.coalesce(named(url_col), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    working_df = to_working_frame(
        pages_df, host=host, path=F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    )
    working_df = working_df.withColumn(
        "key", _path_key(_host_key(F.col("host")), F.col("path"))
    )
    joined_df = lookup_join(
        working_df, "key", _match_rules(working_df.select("key"), rules), "key", "left"
    )
    verdict = F.coalesce("verdict", F.lit(default))
    return restored(
        joined_df,
        pages_df,
        columns_by_name("host", "path", "rule") | {"verdict": verdict},
    )


@settled
def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct ``key`` that has a match."""
    rules_df = Materialized(_normalise_rules(rules)).rows
    keys_df = Materialized(urls.distinct()).rows.withColumn("point", F.col("key"))

    host_matches_df = _sweep_prefix_intervals(
        keys_df, rules_df.select("host_key")
    ).selectExpr("key", "explode(stack) AS host")
    path = F.substring_index("key", _HOST_PATH_SEPARATOR, -1)
    path_points = Materialized(
        host_matches_df.select("key", _path_key(F.col("host"), path).alias("point"))
    )
    path_matches_df = _sweep_prefix_intervals(
        path_points.rows, rules_df.select("rule_key")
    ).filter("size(stack) > 0")
    longest_matches_df = Materialized(
        path_matches_df.select("key", F.element_at("stack", -1).alias("top"))
    ).rows

    precedence = F.struct(F.length("rule"), F.length("host_key"), "rule", "verdict")
    return (
        lookup_join(longest_matches_df, "top", rules_df, "rule_key", "inner")
        .groupBy("key")
        .agg(F.max(precedence).alias("best"))
        .select("key", "best.rule", "best.verdict")
    )


def _sweep_prefix_intervals(points_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return each ``key`` with the ``stack`` of prefixes that match its ``point``, shortest first.

    The stack has one slot per nesting level, and only one interval per level is open at a time.
    A push adds the prefix's length to its slot and a pop subtracts it, so the stack at any
    position is a prefix sum, which can be computed in parallel.
    """
    bounds_df = Materialized(_interval_bounds(prefixes_df)).rows
    slots = [
        f"slot_{level}"
        for level in range(1 + (bounds_df.agg(F.max("level")).first()[0] or 0))
    ]
    delta_cols = (
        F.when(F.col("level") == level, F.col("change")).alias(f"{slot}_change")
        for level, slot in enumerate(slots)
    )
    events_df = points_df.withColumn(
        "place", F.col("point").cast("binary")
    ).unionByName(bounds_df.select("place", *delta_cols), allowMissingColumns=True)
    # Bounds have a null key and sort first, so an interval opens before points equal to its prefix.
    scanned_df = prefix_scan(
        events_df, ["place", "key"], **{s: (F.sum, f"{s}_change") for s in slots}
    )
    open_slots = F.filter(F.array(*slots), lambda slot: slot > 0)
    stack = F.transform(
        open_slots, lambda slot: F.left("point", (slot - 1).cast("int"))
    )
    return scanned_df.filter("key IS NOT NULL").select("key", stack.alias("stack"))


def _interval_bounds(prefixes_df: DataFrame) -> DataFrame:
    """Return each interval's start and end ``place``, with nesting ``level`` and slot ``change``.

    The byte 0xFF never occurs in UTF-8, so appending it gives an upper bound. Lengths are
    incremented by one to distinguish an empty prefix from no prefix.
    """
    bounds_df = (
        prefixes_df.toDF("prefix")
        .distinct()
        .selectExpr(
            "length(prefix) + 1 AS size",
            "stack(2, binary(prefix), 1, concat(binary(prefix), X'FF'), -1) AS (place, step)",
        )
    )
    return prefix_scan(bounds_df, ["place"], open=(F.sum, "step")).selectExpr(
        "place", "open + least(step, 0) AS level", "step * size AS change"
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return one row per distinct ``rule``, with its ``host_key``, ``rule_key`` and ``verdict``."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return (
        rules.filter(
            F.col("verdict").isNotNull() & ~F.col("host").contains(_HOST_PATH_SEPARATOR)
        )
        .groupBy(
            F.concat(host, path).alias("rule"),
            _host_key(host).alias("host_key"),
            _path_key(_host_key(host), path).alias("rule_key"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _host_key(host: Column) -> Column:
    """Reverse a host's labels, so ``www.example.com`` becomes ``com.example.www.``.

    The trailing dot stops ``com.example.`` from matching ``com.examples.``.
    """
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ".")
    return F.when(host == "", "").otherwise(F.concat(reversed_host, F.lit(".")))


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit(_HOST_PATH_SEPARATOR), path)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
