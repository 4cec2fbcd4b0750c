"""Run this package's per-document helpers inside Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsift.runtime import paths
from tillsift.runtime.scratch import get_application_folder

# Approximate number of bytes of an Arrow batch converted to Python objects at a time.
SLICE_BYTES = 1 << 20
# Keep batches small: each is copied several times in off-heap memory when sent to a worker.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_application_folder(spark)}/{package_dir.name}-code.zip"
    paths.write_file(spark, path, buffer.getvalue())
    sc.addPyFile(paths.resolve_path(spark, path)[1].toString())
    _shipped_app_ids.add(sc.applicationId)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into zero-copy slices of roughly ``target_bytes`` each."""
    for batch in batches:
        rows_per_slice = max(1, target_bytes * batch.num_rows // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def iter_row_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """Yield an iterator of row tuples for each small slice of the Arrow batches."""
    for batch in slice_batches(batches, SLICE_BYTES):
        yield zip(*(column.to_pylist() for column in batch.columns))


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func(*row)`` to each row and flatten the results, using Arrow for data transfer."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_slice in iter_row_slices(batches):
            if results := [result for row in row_slice for result in func(*row)]:
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*results), arrow_schema.types)
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(flat_map_batches, schema)
