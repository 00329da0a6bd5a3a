"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host sorts directly before its subdomains: ``net.example.`` is a prefix
of ``net.example.blog.``. Each prefix defines an interval of sorted keys, and any two intervals are
nested or disjoint. A single sweep over rules and URLs in key order therefore finds the stack of
rule intervals that contain each URL. Neither side is broadcast, and everything runs in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import text_or_empty, unpack_documents
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.running import preceding, with_running_aggregates
from tallyhouse.session import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for its keys.
_MAX_KEY_BYTE = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match wins; ties prefer the longer host, then ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Rules with a null host or verdict are ignored, and a null path matches any path. Duplicate pages
    are preserved and duplicate rules count once. Other columns pass through unless their names
    collide with an output column. Either table may be empty.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    endpoints = _interval_endpoints(_build_rule_intervals(rules))
    max_depth = endpoints.agg(F.max("depth")).first()[0] or 1

    # The first sweep matches each URL to rule hosts; the second matches those hosts' path rules.
    urls = parsed.select("host", "path").distinct()
    hosts = _with_interval_stack(
        urls.withColumn("key", _host_key(F.col("host"))), endpoints, max_depth
    )
    hosts = hosts.select("host", "path", F.explode("stack.key").alias("key"))
    path_keys = hosts.withColumn("key", _path_key(F.col("key"), F.col("path")))
    matches = _with_interval_stack(path_keys, endpoints, max_depth)
    best_rules = matches.groupBy("host", "path").agg(
        F.max(F.array_max("stack.rule")).alias("winner")
    )
    return unpack_documents(
        skew_join(parsed, best_rules, ["host", "path"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.name"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Build an interval ``key`` per host and per rule; the ``rule`` struct sorts by precedence."""
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    name = F.concat(host, path)
    rule = F.struct(F.length(name), F.length(host), "verdict", name.alias("name"))
    rules = rules.dropna(subset=["host", "verdict"])
    path_intervals = rules.select(
        _path_key(_host_key(host), path).alias("key"), rule.alias("rule")
    )
    host_intervals = rules.select(_host_key(host).alias("key"))
    intervals = path_intervals.unionByName(host_intervals, allowMissingColumns=True)
    return intervals.groupBy("key").agg(F.max("rule").alias("rule"))


def _interval_endpoints(intervals: DataFrame) -> DataFrame:
    """Return each interval's endpoints with their ``step`` (+1 or -1) and new stack ``depth``."""
    starts = intervals.select(
        "key", F.lit(1).alias("step"), F.struct("*").alias("pushed")
    )
    ends = intervals.select(
        F.concat("key", F.lit(_MAX_KEY_BYTE)), F.lit(-1), F.lit(None)
    )
    endpoints = with_running_aggregates(
        starts.union(ends), [], ["key"], depth=preceding(F.sum, "step")
    )
    return materialize(
        endpoints.withColumn("depth", F.coalesce("depth", F.lit(0)) + F.col("step"))
    )


def _with_interval_stack(
    points: DataFrame, endpoints: DataFrame, max_depth: int
) -> DataFrame:
    """Add the ``stack`` of intervals that contain each point's ``key``, outermost first.

    Keys are ascending, so the last interval pushed at each depth is that depth's running maximum.
    Running maxima and sums can be combined across key ranges, so the sweep runs in parallel.
    """
    stack_slots = {
        f"place_{depth}": preceding(
            F.max, F.when(F.col("depth") == depth, F.col("pushed"))
        )
        for depth in range(1, max_depth + 1)
    }
    events = points.withColumn("is_point", F.lit(True)).unionByName(
        endpoints, allowMissingColumns=True
    )
    order = ["key", "is_point", *[name for name in points.columns if name != "key"]]
    swept = with_running_aggregates(
        events, [], order, height=preceding(F.sum, "step"), **stack_slots
    )
    stack = F.slice(
        F.array(*stack_slots), 1, F.coalesce("height", F.lit(0)).cast("int")
    )
    return swept.filter("is_point").select(*points.columns, stack.alias("stack"))


def _host_key(host: Column) -> Column:
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.array_join(labels, "."), F.lit(".")).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    """Build a key that sorts inside the host's interval but outside those of its subdomains."""
    return F.concat(host_key, F.lit(b"/"), path.cast("binary"))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
