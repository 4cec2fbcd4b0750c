"""Match URLs against any number of allow and block rules on hosts and paths.

With its labels reversed, a host is a prefix of all its subdomains, just as a rule's path is a
prefix of the paths it covers. Keys that share a prefix form an interval in sorted order, so URLs
and rules are sorted together and matched by a sweep line with a stack of open intervals: first by
host, then by path within each host that has rules. The sweep is range-partitioned, with stack state
carried across partitions, so a skewed host with a third of all pages is spread over many tasks and
the rules are never broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    reverse,
    split,
    struct,
    when,
    xxhash64,
)

from tillsift.llm.corpus import ascii_lower, read_corpus
from tillsift.operators.copies import COPY_COUNT_COL, explode_copies
from tillsift.operators.filters import filter_not_null
from tillsift.operators.running import max_before, sum_before, with_running_aggregates
from tillsift.runtime.scratch import materialize

# Production rules as (verdict, host, path).
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so it sorts after anything that can follow a prefix.
UPPER_BOUND_BYTE = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, then
    the longer host, then ``block``. Unmatched pages get a null rule and the ``default`` verdict.

    The host is ASCII-lowercased and runs from ``://`` to the first ``/``, ``?`` or ``#``; the path
    continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``, and neither
    is truncated. Duplicate pages and null ids are preserved, and empty input returns no rows. A
    rule with a null path matches its whole host. Rules with a null host or verdict are ignored, as
    are extra columns.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    page = struct("page_id", ascii_lower(host).alias("host"), path.alias("path")).alias(
        "page"
    )
    urls = pages.select(page).withColumn("key", _host_key(col("page.host")))
    rules = _rank_rules(rules)

    host_prefixes = rules.select(_host_key(col("rule.host")).alias("key")).distinct()
    probes = _match_prefixes(urls, host_prefixes).select(
        "page", posexplode_outer("stack.key")
    )
    probes = probes.select("page", "pos", _path_key(col("col"), col("page.path")))
    rule_key = _path_key(_host_key(col("rule.host")), col("rule.path"))
    path_prefixes = rules.groupBy(rule_key).agg(F.max("rule").alias("rule"))
    matches = _match_prefixes(materialize(probes, "probes"), path_prefixes)

    best_matches = matches.groupBy("page").agg(
        F.max(array_max("stack.rule")).alias("rule"),
        count_if(coalesce("pos", lit(0)) == 0).alias(COPY_COUNT_COL),
    )
    rule = concat("rule.host", "rule.path").alias("rule")
    verdict = coalesce("rule.verdict", lit(default)).alias("verdict")
    return explode_copies(best_matches.select("page.*", rule, verdict, COPY_COUNT_COL))


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Convert each valid rule to a ``rule`` struct; the greatest struct takes precedence."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = struct(
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        (col("verdict") == "block").alias("blocks"),
        "verdict",
        host.alias("host"),
        path.alias("path"),
    )
    return filter_not_null(rules, "host", "verdict").select(rule.alias("rule"))


def _host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``"""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    return concat(host_key, lit(b"?"), path.cast("binary")).alias("key")


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` array of the prefixes that match each row's ``key``, shortest first.

    Intervals of distinct prefixes are either nested or disjoint, so each has a fixed stack level:
    the number of intervals already open at its start. Each level holds its most recently pushed
    interval until the sweep passes that interval's end.
    """
    pushes = prefixes.select("key", lit(1).alias("step"), struct("*").alias("prefix"))
    pops = prefixes.select(
        _prefix_upper_bound(col("key")).alias("key"), lit(-1).alias("step")
    )
    boundaries = pushes.unionByName(pops, allowMissingColumns=True)
    with_levels = with_running_aggregates(
        boundaries, [], ["key"], level=sum_before("step")
    )
    pushes = materialize(with_levels.filter(col("step") == 1), "intervals")
    max_level = pushes.agg(F.max("level")).first()[0] or 0

    level_aggs = {
        f"level_{level}": max_before(when(col("level") == level, col("prefix")))
        for level in range(max_level + 1)
    }
    # Pushes have a null tiebreaker ("ticket"), so they sort before probes with the same key.
    events = probes.withColumn("ticket", xxhash64("*")).unionByName(pushes, True)
    candidates = filter_not_null(
        with_running_aggregates(events, [], ["key", "ticket"], **level_aggs), "ticket"
    )
    stack = F.filter(
        array(*level_aggs), lambda prefix: col("key") < _prefix_upper_bound(prefix.key)
    )
    return candidates.select(*probes.columns, stack.alias("stack"))


def _prefix_upper_bound(prefix: Column) -> Column:
    return concat(prefix, lit(UPPER_BOUND_BYTE))


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path) rules."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rule = col("rule")
    rules_df = spark.range(1, numPartitions=1).select(
        explode(rules_array).alias("rule")
    )
    return rules_df.select(
        rule[0].alias("verdict"), rule[1].alias("host"), rule[2].alias("path")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the production rules to every page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"), create_rules_df(spark, RULES)
    )
