"""Path validation, logging and cleanup shared by all jobs."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillsift.runtime import paths
from tillsift.runtime.scratch import scratch_scope
from tillsift.runtime.session import preferring

log = logging.getLogger(__name__)

# Spark assigns files to tasks largest first, adding a default open cost of 4 MB each. That far
# exceeds the size of compressed feed files and would put all the largest ones in a single task.
FEED_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


@contextmanager
def guarded(
    spark: SparkSession, job: str, reads: Sequence[str], writes: Sequence[str]
) -> Iterator[None]:
    """Log a job's start and its success or failure, and clean up its scratch tables on exit.

    Raises ``ValueError`` before the job runs if an output overlaps an input or another output.
    """
    log.info("%s has started.", job)
    try:
        for i, output in enumerate(writes):
            for other in (*reads, *writes[:i]):
                if paths.paths_overlap(spark, output, other):
                    raise ValueError(f"Output {output} overlaps {other}.")
        with scratch_scope(spark), preferring(spark, FEED_SETTINGS):
            yield
    except Exception as error:
        log.error("%s failed: %s", job, error)
        raise
    log.info(
        "%s is done. Output: %s.", job, ", ".join(map(str, writes)) or "none stored"
    )
