"""Graph analysis of customers who ordered in the same *slot*: a product, state and hour.

Both analyses use the bipartite graph of customers and slots. Customer pairs are never generated,
so the cost of a slot is linear in its number of customers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from tillsift.functions.aggregates import any_true
from tillsift.functions.outcomes import verdict
from tillsift.functions.periods import HOUR, period_index
from tillsift.operators.components import connected_components
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import find_hot_keys, join_lookup
from tillsift.runtime.scratch import materialize, materialize_if_large
from tillsift.sources.tables import read_sales

SLOT_KEYS = ("produto", "uf", "hour")
PROPAGATION_STEPS = 10
STEPS_PER_CHECKPOINT = 4


def _assign_order_slots(orders: DataFrame) -> DataFrame:
    valid_orders = filter_not_null(
        orders, "id_cliente", "produto", "uf", "data_criacao"
    )
    hour = period_index("data_criacao", HOUR).alias("hour")
    return valid_orders.select("id_pedido", "id_cliente", "produto", "uf", hour)


def _get_flagged_order_ids(payments: DataFrame) -> DataFrame:
    return (
        payments.filter(verdict())
        .select("id_pedido", lit(True).alias("flagged"))
        .distinct()
    )


def find_rings(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Find connected components of customers linked by fraud-flagged orders in shared slots.

    Each ring is identified by its smallest customer id.
    """
    flagged_orders = join_lookup(
        _assign_order_slots(orders),
        _get_flagged_order_ids(payments),
        "id_pedido",
        "left_semi",
    )
    customer_slots = materialize_if_large(
        flagged_orders.select("id_cliente", *SLOT_KEYS).distinct(), "members"
    )
    # Linking customers to the slot's smallest id gives the same components as linking all pairs.
    anchors = customer_slots.groupBy(*SLOT_KEYS).agg(
        F.min("id_cliente").alias("anchor")
    )
    rings = connected_components(
        join_lookup(customer_slots, anchors, SLOT_KEYS), "id_cliente", "anchor"
    )
    ring_sizes = rings.groupBy("component").agg(count("*").alias("ring_size"))
    return join_lookup(rings, ring_sizes, "component").select(
        col("node").alias("id_cliente"), col("component").alias("ring_id"), "ring_size"
    )


def _build_weighted_edges(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one edge per customer and ``slot`` id; ``weight`` is the number of slots it represents.

    A single-customer slot only propagates risk back to that customer, so each customer's unshared
    slots are collapsed into one edge with a negative slot id.
    """
    customer_slots = materialize(
        join_lookup(
            _assign_order_slots(orders),
            _get_flagged_order_ids(payments),
            "id_pedido",
            "left",
        )
        .groupBy("id_cliente", *SLOT_KEYS)
        .agg(any_true(col("flagged")).alias("flagged")),
        "members",
    )
    row_id = monotonically_increasing_id()
    shared_slots = customer_slots.groupBy(*SLOT_KEYS).count().filter(col("count") > 1)
    shared_slots = materialize(
        shared_slots.select(*SLOT_KEYS, row_id.alias("slot")), "slots"
    )
    return materialize(
        join_lookup(customer_slots, shared_slots, SLOT_KEYS, "left")
        .groupBy("id_cliente", "slot")
        .agg(count("*").alias("weight"), bool_or("flagged").alias("flagged"))
        .withColumns(
            {"is_shared": isnotnull("slot"), "slot": coalesce("slot", -1 - row_id)}
        ),
        "ties",
    )


def _iterate_risk_propagation(edges: DataFrame, steps: int) -> DataFrame:
    """Propagate risk over ``(id_cliente, slot, weight, start)``, weighting slots by ``weight``."""
    weighted_mean = F.sum(col("weight") * col("mean")) / F.sum("weight")
    hot_customers = find_hot_keys(edges, "id_cliente")
    hot_slots = find_hot_keys(edges, "slot")
    risks = edges.groupBy("id_cliente").agg(F.max("start").alias("risk"))
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            risks = materialize(risks, "risks")
        slot_means = (
            join_lookup(
                edges.select("id_cliente", "slot"),
                risks,
                "id_cliente",
                hot=hot_customers,
            )
            .groupBy("slot")
            .agg(avg("risk").alias("mean"))
        )
        risks = (
            join_lookup(edges, slot_means, "slot", hot=hot_slots)
            .groupBy("id_cliente")
            .agg(((F.max("start") + weighted_mean) / 2).alias("risk"))
        )
    return risks


def propagate_risk(
    orders: DataFrame, payments: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Score each customer's risk from 0 to 1 using their own fraud flags and their neighbors' risk.

    Initial risk is 1 for a customer with a flagged order and 0 otherwise. Each step sets a slot's
    risk to the mean over its customers, then sets a customer's risk to the average of their initial
    risk and the mean over their slots.
    """
    edges = _build_weighted_edges(orders, payments)
    customers = materialize(
        edges.groupBy("id_cliente").agg(
            bool_or("flagged").alias("flagged"),
            F.sum("weight").alias("n_slots"),
            bool_or("is_shared").alias("has_company"),
        ),
        "customers",
    )
    # Customers with no shared slots keep their initial risk, so they can skip propagation.
    initial_risk = col("flagged").cast("double").alias("start")
    linked_customers = customers.filter("has_company").select(
        "id_cliente", initial_risk
    )
    edges = join_lookup(
        edges.select("id_cliente", "slot", "weight"), linked_customers, "id_cliente"
    )
    risks = _iterate_risk_propagation(materialize(edges, "ties"), steps)
    return customers.join(risks, "id_cliente", "left").select(
        "id_cliente", "flagged", "n_slots", coalesce("risk", initial_risk).alias("risk")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rings of customers linked by flagged orders with the same product, state and hour."""
    return find_rings(*read_sales(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate fraud risk from flagged customers to other customers through shared slots."""
    return propagate_risk(*read_sales(spark, data_dir))
