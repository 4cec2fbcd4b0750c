"""Pre-run checks for empty, malformed and redelivered feed files.

Each check takes the two feeds as line tables, as read from directories by
``tillsift.sources.lines.read_lines``, and returns one row per ``feed`` and ``arquivo`` (file).
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tillsift.functions.text import is_not_blank
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize, materialize_if_large
from tillsift.sources.lines import FeedFormat, order_feed, payment_feed
from tillsift.sources.tables import read_table

log = logging.getLogger(__name__)


class MalformedFeedError(ValueError):
    """Raised when a feed file contains a record that does not match the feed's format."""


def _check_both_feeds(
    check: Callable[[FeedFormat, DataFrame], DataFrame],
    order_lines: DataFrame,
    payment_lines: DataFrame,
) -> DataFrame:
    order_results, payment_results = (
        check(feed, lines).select(lit(feed.name).alias("feed"), "*")
        for feed, lines in (
            (order_feed(), order_lines),
            (payment_feed(), payment_lines),
        )
    )
    return order_results.unionByName(payment_results)


def _summarise_files(feed: FeedFormat, lines: DataFrame) -> DataFrame:
    """Return each file's record count and arrival time, including files with only blank lines."""
    n_records = greatest(count_if(is_not_blank("texto")) - int(feed.header), lit(0))
    return lines.groupBy("arquivo").agg(
        n_records.alias("n_records"), F.min("recebido_em").alias("arrived_at")
    )


def _count_records(feed: FeedFormat, lines: DataFrame) -> DataFrame:
    file_counts = _summarise_files(feed, lines).drop("arrived_at")
    feed_total = file_counts.agg(
        coalesce(F.sum("n_records"), lit(0)).alias("n_records")
    )
    return file_counts.unionByName(feed_total, allowMissingColumns=True)


def check_emptiness(order_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Count records per file and per feed. Feed totals have a null ``arquivo``.

    Logs a warning for a feed without records, since a run on it would publish an empty report.
    """
    counts = _check_both_feeds(_count_records, order_lines, payment_lines)
    counts = materialize(
        counts.withColumn("is_empty", col("n_records") == 0), "record-counts"
    )
    for row in counts.filter(col("arquivo").isNull() & col("is_empty")).take(2):
        log.warning("Feed %s is empty.", row.feed)
    return counts


def _count_malformed(feed: FeedFormat, lines: DataFrame) -> DataFrame:
    bad_line = when(col("is_record") & isnotnull("reason"), col("num_linha"))
    return (
        feed.parse(feed.mark_records(lines))
        .select("arquivo", "is_record", bad_line.alias("bad_line"))
        .groupBy("arquivo")
        .agg(
            count_if("is_record").alias("n_records"),
            count("bad_line").alias("n_malformed"),
            F.min("bad_line").alias("first_bad_line"),
        )
    )


def validate_files(
    order_lines: DataFrame, payment_lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Validate every field of every record; a file is ``accepted`` if it has no malformed records.

    With ``strict``, raise :class:`MalformedFeedError` naming the first rejected file and line.
    """
    results = _check_both_feeds(_count_malformed, order_lines, payment_lines)
    results = results.withColumn("accepted", col("n_malformed") == 0)
    if strict:
        results = materialize(results, "gate")
        if (
            rejected := results.filter(~col("accepted"))
            .orderBy("feed", "arquivo")
            .first()
        ):
            raise MalformedFeedError(
                f"Feed {rejected.feed}: {rejected.arquivo} has {rejected.n_malformed} malformed record(s), "
                f"the first on line {rejected.first_bad_line}."
            )
    return results


def _count_redelivered(feed: FeedFormat, lines: DataFrame) -> DataFrame:
    file_stats = materialize_if_large(_summarise_files(feed, lines), "files")
    # Shuffle the SHA-256 digest instead of the full line to reduce shuffle size.
    digest = unhex(sha2("texto", 256)).alias("digest")
    digest_counts = (
        join_lookup(
            feed.records(lines).select("arquivo", digest), file_stats, "arquivo"
        )
        .groupBy("digest", "arrived_at", "arquivo")
        .agg(count("*").alias("n_copies"))
    )
    # A record is new only in the first file containing it, so counting new ones needs no self-join.
    new_record_counts = (
        digest_counts.groupBy("digest")
        .agg(F.min(struct("arrived_at", "arquivo", "n_copies")).alias("first"))
        .groupBy(col("first.arquivo").alias("arquivo"))
        .agg(F.sum("first.n_copies").alias("n_new"))
    )
    n_seen_before = col("n_records") - coalesce("n_new", lit(0))
    return file_stats.join(new_record_counts, "arquivo", "left").select(
        "arquivo",
        "n_records",
        n_seen_before.alias("n_seen_before"),
        ((col("n_records") > 0) & col("n_new").isNull()).alias("redelivered"),
    )


def audit_redelivery(order_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Count the records in each file whose raw text exactly duplicates one in an earlier file.

    A file is ``redelivered`` if it has records and all were seen before. Duplicates within a single
    file do not count.
    """
    return _check_both_feeds(_count_redelivered, order_lines, payment_lines)


def feed_emptiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag empty files in the regular feeds, and warn if an entire feed is empty."""
    return check_emptiness(
        read_table(spark, data_dir, "pedidos_csv"),
        read_table(spark, data_dir, "pagamentos_json"),
    )


def feed_file_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flag the unvalidated feed files that would abort a fail-fast run."""
    return validate_files(
        read_table(spark, data_dir, "pedidos_csv_triagem"),
        read_table(spark, data_dir, "pagamentos_json_triagem"),
        strict,
    )


def feed_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed files with previously delivered records, since duplicates multiply report rows."""
    return audit_redelivery(
        read_table(spark, data_dir, "pedidos_csv"),
        read_table(spark, data_dir, "pagamentos_json"),
    )
