"""Incrementally written Parquet tables, partitioned by batch ID.

A batch is committed once its partition has a ``_SUCCESS`` marker. Writes are idempotent: replaying
a committed batch is a no-op, and replaying an interrupted one overwrites it. Each table assumes a
single writer, which commits a batch before starting the next.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tillsift.operators.ranking import latest_per_key
from tillsift.operators.skew import join_lookup
from tillsift.runtime import paths
from tillsift.sources.tables import replace_table

BATCH_ID_COL = "batch_id"
SNAPSHOT_INTERVAL = 32


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table to which batches only append rows."""

    spark: SparkSession
    path: str
    schema: StructType

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in order, optionally only those below ``before``."""
        names = paths.list_child_names(self.spark, self.path)
        ids = sorted(
            int(name.split("=")[1])
            for name in names
            if name.startswith(f"{BATCH_ID_COL}=")
        )
        if ids and not self._is_complete(ids[-1]):
            ids.pop()
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and read it back."""
        if not self._is_complete(batch_id):
            replace_table(df.select(self.schema.names), self._folder(batch_id))
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._scan([batch_id]).drop(BATCH_ID_COL)

    def write_stateful(self, df: DataFrame, batch_id: int) -> None:
        """Like :meth:`write`, but still compute a replayed batch, as stateful streams require."""
        if self._is_complete(batch_id):
            df.write.format("noop").mode("append").save()
        else:
            self.write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as it was before the given batch."""
        return self._scan(self.batch_ids(before)).drop(BATCH_ID_COL)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID_COL}={batch_id}"

    def _is_complete(self, batch_id: int) -> bool:
        return paths.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH_ID_COL, LongType())])
        if not batch_ids:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))


@dataclass(frozen=True)
class UpsertTable(AppendOnlyTable):
    """A merge-on-read table with one row per key, into which each batch is upserted.

    A batch stores only its changed rows, at most one per key, and reads keep the row with the
    highest ``version`` for each key. Every ``SNAPSHOT_INTERVAL``-th batch stores a full snapshot,
    so a reader merges a bounded number of batches and never opens older ones.
    """

    keys: Sequence[str]
    version: Sequence[str] = (BATCH_ID_COL,)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id % SNAPSHOT_INTERVAL == 0 and (
            previous_ids := self._live_batch_ids(batch_id)
        ):
            updates = df.select(*self.schema.names, lit(batch_id).alias(BATCH_ID_COL))
            df = self._newest(self._scan(previous_ids).unionByName(updates))
        return super().write(df, batch_id)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally semi-joined to the keys in ``among``."""
        live_ids = self._live_batch_ids(before)
        df = self._scan(live_ids)
        if among is not None:
            df = join_lookup(df, among, among.columns, "left_semi")
        return (self._newest(df) if len(live_ids) > 1 else df).select(self.schema.names)

    def _live_batch_ids(self, before: int | None) -> list[int]:
        committed_ids = self.batch_ids(before)
        snapshot_id = max(
            (n for n in committed_ids if n % SNAPSHOT_INTERVAL == 0), default=0
        )
        return [batch_id for batch_id in committed_ids if batch_id >= snapshot_id]

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.version)
