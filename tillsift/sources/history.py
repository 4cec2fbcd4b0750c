"""History of a stream's previous batches, compacted to keep lookups cheap."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import LongType, StructField, StructType

from tillsift.runtime import paths
from tillsift.runtime.scratch import ROW_GROUP_OPTIONS
from tillsift.sources.tables import replace_table

COMPACTION_FAN_IN = 4
NUM_ID_BUCKETS = 1 << 14


def order_id_bucket() -> Column:
    """Return the hash bucket used for lookups by ``id_pedido``."""
    return pmod(F.hash("id_pedido"), NUM_ID_BUCKETS)


@dataclass(frozen=True)
class CompactedHistory:
    """Rows of consecutive batches starting at 0, compacted and sorted by bucket.

    Compaction is tiered: every four batches are merged into one directory, then every four of
    those, and so on. A lookup over n batches therefore opens O(log n) directories, and Parquet
    skips row groups that contain none of the requested buckets.

    ``shelf`` is the bucket expression: a low-cardinality number such as a day or a short hash.
    ``condense`` pre-aggregates rows before they are written. Writes are idempotent, so a batch can
    safely be replayed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    shelf: Column
    condense: Callable[[DataFrame], DataFrame]

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Pre-aggregate and write a batch unless it is already committed, and read it back."""
        return self._scan(self._stored(1, batch_id, lambda: df)).drop("shelf")

    def look_back(self, before: int, buckets: DataFrame) -> DataFrame:
        """Read the batches below ``before``, filtered to ``buckets``, a single-column DataFrame."""
        folders, span = [], 1
        while before:
            before, remainder = divmod(before, COMPACTION_FAN_IN)
            folders += [
                self._merged(span, before * COMPACTION_FAN_IN + n)
                for n in range(remainder)
            ]
            span *= COMPACTION_FAN_IN
        in_list = ", ".join(f"{bucket}L" for (bucket,) in buckets.distinct().collect())
        return (
            self._scan(*folders).filter(f"shelf IN ({in_list or 'NULL'})").drop("shelf")
        )

    def _merged(self, span: int, index: int) -> str:
        """Return the directory for a range of ``span`` batches, compacting them on first use."""
        if span == 1:
            return self._folder(span, index)
        children = range(index * COMPACTION_FAN_IN, (index + 1) * COMPACTION_FAN_IN)
        folders = (self._merged(span // COMPACTION_FAN_IN, child) for child in children)
        return self._stored(span, index, lambda: self._scan(*folders).drop("shelf"))

    def _stored(self, span: int, index: int, build_df: Callable[[], DataFrame]) -> str:
        folder = self._folder(span, index)
        if not paths.exists(self.spark, f"{folder}/_SUCCESS"):
            bucketed = self.condense(build_df()).withColumn(
                "shelf", self.shelf.cast("long")
            )
            # Sorting by the other columns too lets a skewed bucket be split across files.
            sort_by = bucketed.sortWithinPartitions if span == 1 else bucketed.orderBy
            replace_table(
                sort_by("shelf", *self.schema.names), folder, **ROW_GROUP_OPTIONS
            )
        return folder

    def _folder(self, span: int, index: int) -> str:
        return f"{self.path}/batches-{index * span}-to-{(index + 1) * span - 1}"

    def _scan(self, *folders: str) -> DataFrame:
        schema = StructType([*self.schema, StructField("shelf", LongType())])
        return self.spark.read.schema(schema).parquet(*folders)
