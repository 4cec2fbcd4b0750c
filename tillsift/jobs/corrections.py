"""Upsert order corrections, build the order version history, and restate the report.

An order id's latest correction, by timestamp and then correction id, replaces all of its rows with
a single row, or deletes them if it is a cancellation. Corrections with a null order id are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillsift.functions.periods import REPORT_YEAR, in_year, year_start
from tillsift.operators.filters import filter_not_null
from tillsift.operators.ranking import latest_per_key
from tillsift.operators.running import min_after, sum_before, with_running_aggregates
from tillsift.operators.skew import find_hot_keys, join_lookup
from tillsift.plans.reporting.report import (
    filter_by_creation_year,
    count_declines_per_order,
    select_order_columns,
)
from tillsift.runtime.scratch import materialize_if_large, new_scratch_path
from tillsift.schemas import CORRECTIONS_SCHEMA, ORDERS_SCHEMA, REPORT_SCHEMA
from tillsift.sources.batches import AppendOnlyTable, UpsertTable
from tillsift.sources.tables import read_sales, read_table, replace_table

CORRECTION_ORDER = ("registrado_em", "id_correcao")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each order id."""
    return latest_per_key(
        filter_not_null(corrections, "id_pedido"), ["id_pedido"], CORRECTION_ORDER
    )


class OrderStore:
    """A persisted orders table that supports upserting corrections.

    The initial snapshot is written once. A merge writes only the corrected ids, so its cost scales
    with the batch rather than the table. Cancellations are kept as tombstones, so a late or
    replayed batch cannot undo a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._start = AppendOnlyTable(spark, f"{path}/start", ORDERS_SCHEMA)
        self._corrected = UpsertTable(
            spark,
            f"{path}/corrected",
            CORRECTIONS_SCHEMA,
            keys=["id_pedido"],
            version=CORRECTION_ORDER,
        )

    def start(self, orders: DataFrame) -> None:
        """Write the initial snapshot unless it already exists."""
        self._start.write(orders, 0)

    def merge(self, corrections: DataFrame) -> None:
        """Upsert a batch of corrections. If interrupted, retry with the same batch."""
        next_batch_id = max(self._corrected.batch_ids(), default=-1) + 1
        self._corrected.write(get_latest_corrections(corrections), next_batch_id)

    def read(self) -> DataFrame:
        """Return the current orders, with ``id_correcao`` set on corrected rows."""
        corrected = self._corrected.read()
        unchanged = join_lookup(self._start.read(), corrected, "id_pedido", "left_anti")
        upserted = corrected.filter(~col("cancelado")).select(
            *ORDERS_SCHEMA.names, "id_correcao"
        )
        return unchanged.unionByName(upserted, allowMissingColumns=True)


def build_history(orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every version of each order with its validity period (SCD Type 2).

    An id's distinct order rows are version 0, and its distinct corrections are numbered from 1.
    """
    corrections = filter_not_null(corrections, "id_pedido")
    corrected = with_running_aggregates(
        corrections,
        "id_pedido",
        CORRECTION_ORDER,
        find_hot_keys(corrections, "id_pedido"),
        distinct=True,
        n_earlier=sum_before(lit(1)),
        valid_to=min_after("registrado_em"),
    ).select(
        *ORDERS_SCHEMA.names,
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        "cancelado",
        col("registrado_em").alias("valid_from"),
        "valid_to",
    )
    first_correction = corrections.groupBy("id_pedido").agg(
        F.min("registrado_em").alias("valid_to")
    )
    original = (
        join_lookup(
            filter_not_null(orders, "id_pedido"), first_correction, "id_pedido", "left"
        )
        .distinct()
        .withColumns({"version_no": lit(0), "cancelado": lit(False)})
    )
    versions = corrected.unionByName(original, allowMissingColumns=True)
    return versions.withColumn(
        "is_current", col("valid_to").isNull() & ~col("cancelado")
    )


def restate_report(
    orders: DataFrame, payments: DataFrame, corrections: DataFrame, year: int
) -> DataFrame:
    """Return the report rows whose count changes after corrections, with old and new counts.

    Only corrected ids can differ, so neither report is built in full.
    """
    latest = materialize_if_large(get_latest_corrections(corrections), "corrections")
    before = join_lookup(
        select_order_columns(filter_by_creation_year(orders, year)),
        latest,
        "id_pedido",
        "left_semi",
    )
    after = select_order_columns(
        filter_by_creation_year(latest.filter(~col("cancelado")), year)
    )
    changed = (
        before.withColumn("is_after", lit(False))
        .unionByName(after.withColumn("is_after", lit(True)))
        .groupBy(*before.columns)
        .agg(
            count_if(~col("is_after")).alias("n_before"),
            count_if("is_after").alias("n_after"),
        )
        .filter(col("n_before") != col("n_after"))
    )
    return count_declines_per_order(
        materialize_if_large(changed, "changes"), payments
    ).select(
        *REPORT_SCHEMA.names,
        *((col(name) * col("n_rows")).alias(name) for name in ("n_before", "n_after")),
    )


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    store: str | None = None,
) -> DataFrame:
    """Load the orders, then upsert corrections in three batches: before, in and after ``year``."""
    table = OrderStore(spark, store or new_scratch_path(spark, "orders"))
    table.start(read_table(spark, data_dir, "pedidos"))
    corrections = read_table(spark, data_dir, "pedidos_correcoes")
    table.merge(corrections.filter(col("registrado_em") < year_start(year)))
    table.merge(corrections.filter(in_year("registrado_em", year)))
    table.merge(corrections.filter(col("registrado_em") >= year_start(year + 1)))
    return table.read()


def order_version_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write every version of each order with its validity period, for auditing past reports."""
    history = build_history(
        read_table(spark, data_dir, "pedidos"),
        read_table(spark, data_dir, "pedidos_correcoes"),
    )
    return replace_table(history, store or new_scratch_path(spark, "history"))


def report_restatement_diff(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the rows that corrections add to or remove from the published report."""
    corrections = read_table(spark, data_dir, "pedidos_correcoes")
    return restate_report(*read_sales(spark, data_dir), corrections, year)
