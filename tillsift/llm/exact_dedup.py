"""Streaming exact deduplication of documents, with no time limit between duplicates.

The stream keeps one RocksDB state entry per digest, without expiry: the id, file and row index of
the first document with that digest. The state holds no text. When a document matches an entry,
both texts are read back from their files and compared in full, so that a hash collision never
causes a false duplicate.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    pmod,
    replace,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tillsift.llm.corpus import text_or_empty
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize, new_scratch_path, scratch_scope
from tillsift.sources.batches import AppendOnlyTable
from tillsift.sources.tables import (
    read_parquet,
    replace_table,
    stream_parquet,
    table_path,
)
from tillsift.streaming.launch import AVAILABLE_NOW_TRIGGER, Trigger, start_stream

WHITE_SPACE = " \t\n\v\f\r"

DOCUMENT_SCHEMA = StructType().add("doc_id", "long").add("text", "string")
ROW_LOCATION_SCHEMA = StructType().add("file", "string").add("row", "long")
VERDICT_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("place", ROW_LOCATION_SCHEMA)
    .add("n_code_points", "integer")
    .add("digest", "binary")
    # The state entry for the digest, which points to this document if it was seen first.
    .add("original_id", "long")
    .add("original_place", ROW_LOCATION_SCHEMA)
    # The normalised text, set only on a hash collision with the original.
    .add("collision", "binary")
)

# Size in 64-bit words of the Bloom filter that drops unneeded texts before the comparison shuffle.
FILTER_WORDS = 1 << 20


def normalised_text() -> Column:
    """Return the text as UTF-8 bytes, with all ASCII whitespace removed."""
    text = text_or_empty()
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text.cast("binary")


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 hash of ``content``. This is the default digest."""
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class ExactDedupStream:
    """Detects exact duplicates in the Parquet table ``landing``, keeping its state in ``store``.

    Files may be added to ``landing`` but must not be removed, because the state references them.
    """

    spark: SparkSession
    landing: str
    store: str
    digest: Callable[[Column], Column] = sha256

    @property
    def verdicts(self) -> AppendOnlyTable:
        """Append-only table mapping each processed document to its original."""
        return AppendOnlyTable(self.spark, f"{self.store}/verdicts", VERDICT_SCHEMA)

    def start(
        self, trigger: Trigger = AVAILABLE_NOW_TRIGGER, **options
    ) -> StreamingQuery:
        """Start or resume the stream. Options such as ``maxBytesPerTrigger`` limit batch size."""
        documents = stream_parquet(self.spark, self.landing, DOCUMENT_SCHEMA, **options)
        # Both branches below reuse this shuffle, so each text is hashed only once.
        hashed_docs = documents.select(
            self.digest(normalised_text()).alias("digest"),
            struct(
                current_timestamp().alias("seen_at"),
                _row_location(documents),
                "doc_id",
                length(text_or_empty()).alias("n_code_points"),
            ).alias("document"),
        ).repartition("document.place")
        originals = hashed_docs.groupBy("digest").agg(
            F.min("document").alias("original")
        )
        changes = hashed_docs.unionByName(originals, allowMissingColumns=True)
        writer = changes.writeStream.outputMode("update").foreachBatch(self._judge)
        return start_stream(self.spark, writer, self.store, trigger)

    def groups(self) -> DataFrame:
        """Return each processed document with its duplicate ``group_size`` and the id to keep.

        Texts are duplicates if they are equal ignoring whitespace; null counts as empty. Each group
        keeps the row with the most code points, breaking ties by smallest id (nulls last) and then
        earliest location, so exactly one row is ``kept`` even among identical rows. Texts are
        compared in full regardless of length. Empty input returns no rows, and other columns are
        ignored.
        """
        members = self.verdicts.read().withColumn(
            "group", struct("original_place", "collision")
        )
        rank = struct(-col("n_code_points"), isnull("doc_id"), "doc_id", "place")
        groups = members.groupBy("group").agg(
            F.min(rank).alias("best"), count("*").alias("size")
        )
        duplicate_groups = materialize(groups.filter(col("size") > 1), "groups")
        is_kept = isnull("best") | (col("best.place") == col("place"))
        return join_lookup(members, duplicate_groups, "group", "left").select(
            "doc_id",
            when(is_kept, col("doc_id")).otherwise(col("best.doc_id")).alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            is_kept.alias("kept"),
            "digest",
            "place",
        )

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            changes = materialize(batch_df, "changes")
            new_docs = changes.filter(isnull("original")).select("digest", "document.*")
            originals = changes.filter(isnotnull("original")).select(
                "digest",
                col("original.doc_id").alias("original_id"),
                col("original.place").alias("original_place"),
            )
            matched = materialize(join_lookup(new_docs, originals, "digest"), "matched")
            candidates = matched.filter(col("place") != col("original_place"))
            self.verdicts.write(
                matched.join(self._collisions(candidates), "place", "left"), batch_id
            )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return hash collisions: candidates whose normalised text differs from the original's."""
        locations = candidates.select(
            explode(array("place", "original_place")).alias("place")
        )
        contents = materialize(self._contents_around(locations), "contents")
        texts = candidates.select("place", "original_place").join(contents, "place")
        pairs = join_lookup(
            texts, contents.toDF("original_place", "original"), "original_place"
        )
        collisions = pairs.filter(col("content") != col("original"))
        return collisions.select("place", col("content").alias("collision"))

    def _contents_around(self, locations: DataFrame) -> DataFrame:
        """Read the normalised texts at ``locations``, plus any Bloom filter false positives."""
        files = [
            row.file for row in locations.select("place.file").distinct().collect()
        ]
        documents = read_parquet(locations.sparkSession, self.landing, DOCUMENT_SCHEMA)
        scan = documents.filter(col("_metadata.file_path").isin(files))

        key_hash = xxhash64("place")
        word_index = pmod(shiftright(key_hash, 6), FILTER_WORDS)
        bit = call_function(
            "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
        )
        bloom = locations.groupBy(word_index.alias("word")).agg(
            bit_or(bit).alias("bits")
        )
        in_bloom = (word_index == col("word")) & (col("bits").bitwiseAND(bit) != 0)
        filtered = scan.select(_row_location(scan), "text").join(
            broadcast(bloom), in_bloom, "left_semi"
        )
        return filtered.select("place", normalised_text().alias("content"))


def _row_location(scan: DataFrame) -> Column:
    meta = scan.metadataColumn("_metadata")
    return struct(meta.file_path.alias("file"), meta.row_index.alias("row")).alias(
        "place"
    )


def find_duplicate_groups(
    spark: SparkSession, landing: str, store: str | None = None
) -> DataFrame:
    """Process all new files in ``landing`` and return :meth:`ExactDedupStream.groups`."""
    stream = ExactDedupStream(
        spark, landing, store or new_scratch_path(spark, "copies")
    )
    stream.start().awaitTermination()
    return stream.groups()


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` according to :meth:`ExactDedupStream.groups`, preserving all columns."""
    spark = docs.sparkSession
    landing = new_scratch_path(docs.sparkSession, "landing")
    staged_docs = replace_table(docs, landing)
    duplicates = (
        find_duplicate_groups(spark, landing).filter(~col("kept")).select("place")
    )
    rows = staged_docs.select(struct("*").alias("document"), _row_location(staged_docs))
    return rows.join(materialize(duplicates, "dropped"), "place", "left_anti").select(
        "document.*"
    )


def exact_copies(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each document's duplicate group size and the id of the document to keep."""
    groups = find_duplicate_groups(spark, table_path(data_dir, "documents"), store)
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)
