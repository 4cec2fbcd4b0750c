"""Schemas of the feeds and tables.

Column names are the shop's own, in Portuguese: *pedido* is an order, *pagamento* a payment and
*uf* a state code. All fields are nullable, and no key constraints are enforced.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def layout(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ORDERS_SCHEMA = layout(
    id_pedido=StringType(),
    produto=StringType(),
    valor_unitario=FloatType(),
    quantidade=LongType(),
    data_criacao=TimestampType(),
    uf=StringType(),
    id_cliente=LongType(),
)

# ``status`` is true for an approved attempt; ``fraude`` is true for one flagged as fraudulent.
PAYMENTS_SCHEMA = layout(
    id_pedido=StringType(),
    forma_pagamento=StringType(),
    valor_pagamento=FloatType(),
    status=BooleanType(),
    data_processamento=TimestampType(),
    avaliacao_fraude=layout(fraude=BooleanType(), score=FloatType()),
)

REPORT_SCHEMA = layout(
    id_pedido=StringType(),
    uf=StringType(),
    forma_pagamento=StringType(),
    valor_total=DoubleType(),
    data_pedido=TimestampType(),
)

# A correction either contains the full updated order row or cancels the order.
CORRECTIONS_SCHEMA = layout(
    id_correcao=LongType(),
    registrado_em=TimestampType(),
    cancelado=BooleanType(),
    **{field.name: field.dataType for field in ORDERS_SCHEMA},
)

STATES_SCHEMA = layout(uf=StringType(), regiao=StringType())

# Profit margin per product, as a percentage of the amount.
MARGINS_SCHEMA = layout(produto=StringType(), margem_pct=LongType())

# Raw feed lines: file name, line number, file arrival time and line text.
FEED_LINES_SCHEMA = layout(
    arquivo=StringType(),
    num_linha=LongType(),
    recebido_em=TimestampType(),
    texto=StringType(),
)

QUARANTINE_SCHEMA = layout(
    arquivo=StringType(),
    num_linha=LongType(),
    reason=StringType(),
    texto=StringType(),
)


def prune_missing_fields(declared: StructType, actual: StructType) -> StructType:
    """Return the declared schema without fields missing from ``actual``, including nested ones."""
    common_fields = {}
    for field in declared:
        if field.name in actual.names:
            data_types = field.dataType, actual[field.name].dataType
            is_nested = all(
                isinstance(data_type, StructType) for data_type in data_types
            )
            common_fields[field.name] = (
                prune_missing_fields(*data_types) if is_nested else field.dataType
            )
    return layout(**common_fields)


def get_leaf_paths(schema: StructType) -> list[str]:
    """Return the dotted paths of a schema's leaf fields, including those nested in structs."""
    paths = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths += [
                f"{field.name}.{subpath}" for subpath in get_leaf_paths(field.dataType)
            ]
        else:
            paths.append(field.name)
    return paths
