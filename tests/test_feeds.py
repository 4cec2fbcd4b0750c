"""Tests for the fail-fast feed readers, the line parsers, and consistency between them."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from tests.rows import (
    HEADER,
    at,
    csv_line,
    json_line,
    order,
    payment,
    to_tuples,
    write_file,
)
from tillsift import read_orders, read_payments, schemas

GOOD_ORDERS = {
    "a;LAMP;10;1;2025-03-01T12:00:00;SP;1": order(),
    'b;"TV 32\\"; LED";-0.5;-3;2025-03-01T09:00:00.000001-03:00; sp ;9223372036854775807': order(
        "b", "2025-03-01T12:00:00.000001", " sp ", -0.5, -3, 'TV 32"; LED', 2**63 - 1
    ),
    f'"c ";{"é" * 5000};"10.0";1;2025-03-01T12:00:00Z;SP;1': order(
        "c ", product="é" * 5000
    ),
    "#d;A\\B\uffff;10;1;2025-03-01T12:00:00;SP;1": order("#d", product="A\\B\uffff"),
    ';"";;;;;': dict.fromkeys(schemas.ORDERS_SCHEMA.names),
}
NULL_PAYMENT = dict.fromkeys(schemas.PAYMENTS_SCHEMA.names)
GOOD_PAYMENTS = {
    json_line(payment()): payment(),
    json_line(dict(reversed(payment("b").items()))): payment("b"),
    ' {"id_pedido": "\\u00e9\\"", "forma_pagamento": "", "valor_pagamento": 3} ': NULL_PAYMENT
    | {"id_pedido": 'é"', "forma_pagamento": "", "valor_pagamento": 3.0},
    '{"Status": true, "origin": {"status": "x"}, "status": null}': NULL_PAYMENT,
    '{"avaliacao_fraude": {}}': NULL_PAYMENT
    | {"avaliacao_fraude": {"fraude": None, "score": None}},
    '{"data_processamento": "2025-03-01T12:05:00.25"}': NULL_PAYMENT
    | {"data_processamento": at("2025-03-01T12:05:00.250")},
}

# Synthetic, intentionally malformed lines, each mapped to its expected rejection reason.
BAD_ORDERS = {
    "a;LAMP;10;1;2025-03-01T12:00:00;SP": "field_count",
    "a;TV; LED;10;1;2025-03-01T12:00:00;SP;1": "field_count",
    "a;LAMP;10;1;2025-03-01T12:00:00;SP;1;": "field_count",
    HEADER: "valor_unitario",
    "a;LAMP;12,50;two;2025-03-01T12:00:00;SP;1": "valor_unitario",
    "a;LAMP;R$ 12.5;1;2025-03-01T12:00:00;SP;1": "valor_unitario",
    "a;LAMP;10;2.0;2025-03-01T12:00:00;SP;1": "quantidade",
    "a;LAMP;10;1;09/03/2025;SP;1": "data_criacao",
    "a;LAMP;10;1;2025-02-30T12:00:00;SP;1": "data_criacao",
    "a;LAMP;10;1;2025-03-01T12:00:00;SP;9223372036854775808": "id_cliente",
}
BAD_PAYMENTS = {
    '{"id_pedido": "a", "status": tr': "not_object",
    '{"status": "false", "valor_pagamento":': "not_object",
    '"status": true}': "not_object",
    "connection reset": "not_object",
    "42": "not_object",
    '{"status": 0, "valor_pagamento": "10.0"}': "valor_pagamento",
    '{"valor_pagamento": "NaN"}': "valor_pagamento",
    '{"status": "false"}': "status",
    '{"status": ""}': "status",
    '{"data_processamento": "2025-02-30T00:00:00"}': "data_processamento",
    '{"avaliacao_fraude": [false]}': "avaliacao_fraude",
    '{"avaliacao_fraude": {"score": "low", "fraude": 0}}': "fraude",
    '{"avaliacao_fraude": {"fraude": false, "score": "0.5"}}': "score",
}
# Malformed lines that Spark's built-in reader would accept.
SUBTLY_BAD_PAYMENTS = {
    '{"id_pedido": "a"} and more': "not_object",
    '{"id_pedido": "a"}{"id_pedido": "b"}': "not_object",
    '{"id_pedido": "a"},{"id_pedido": "b"}': "not_object",
    '{"id_pedido": "a"}]}': "not_object",
    '[{"id_pedido": "a"}]': "not_object",
    "null": "not_object",
    '{"data_processamento": 1740830400}': "data_processamento",
}


def test_readers_parse_well_formed_records(spark, tmp_path):
    write_file(tmp_path / "orders.csv.gz", [HEADER, *GOOD_ORDERS])
    write_file(tmp_path / "payments.json.gz", GOOD_PAYMENTS)
    orders_df = read_orders(spark, tmp_path / "orders.csv.gz")
    payments_df = read_payments(spark, tmp_path / "payments.json.gz")
    assert orders_df.toArrow().to_pylist() == list(GOOD_ORDERS.values())
    assert payments_df.toArrow().to_pylist() == list(GOOD_PAYMENTS.values())


@pytest.mark.parametrize(
    ("read", "line", "reason"),
    [
        *((read_orders, *case) for case in BAD_ORDERS.items()),
        *(
            (read_payments, *case)
            for case in (BAD_PAYMENTS | SUBTLY_BAD_PAYMENTS).items()
        ),
    ],
)
def test_readers_fail_fast_on_malformed_record(spark, tmp_path, read, line, reason):
    write_file(tmp_path / "march", [line])
    with pytest.raises(
        SparkRuntimeException, match=rf"Malformed \w+ \({reason}\) in march"
    ):
        read(spark, tmp_path, header=False).filter("id_pedido = 'another'").count()


def test_reads_multiline_records_and_validates_field_count(spark, tmp_path):
    valid_record = 'a;"TWO\nLINES";10;1;2025-03-01T12:00:00;SP;1'
    write_file(tmp_path / "1.csv", [HEADER, valid_record])
    actual = read_orders(spark, tmp_path, multiLine=True).toArrow().to_pylist()
    assert actual == [order(product="TWO\nLINES")]
    write_file(tmp_path / "2.csv", [HEADER, valid_record.removesuffix(";1")])
    with pytest.raises(SparkRuntimeException, match="field_count"):
        read_orders(spark, tmp_path, ["id_pedido"], multiLine=True).collect()


def test_readers_support_custom_encoding_and_timestamp_format(spark, tmp_path):
    options = {
        "encoding": "ISO-8859-1",
        "timestampFormat": "dd/MM/yyyy HH:mm",
        "header": False,
    }
    (tmp_path / "o").write_text(
        "a;FOGÃO;10;1;01/03/2025 12:00;SP;1\n;;;;;;\n", "latin-1"
    )
    line = '{"id_pedido": "é", "data_processamento": "01/03/2025 12:00"}'
    (tmp_path / "p").write_text(line, "latin-1")
    orders = read_orders(spark, tmp_path / "o", **options).toArrow().to_pylist()
    assert orders == [
        order(product="FOGÃO"),
        dict.fromkeys(schemas.ORDERS_SCHEMA.names),
    ]
    payments_df = read_payments(
        spark, tmp_path / "p", ["id_pedido", "data_processamento"], **options
    )
    assert to_tuples(payments_df) == [("é", at("2025-03-01T12:00:00"))]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("read", "lines"),
    [
        (read_orders, [HEADER, *[csv_line(order())] * 5000]),
        (read_payments, [json_line(payment())] * 5000),
    ],
    ids=["orders", "payments"],
)
def test_readers_repartition_single_gzip_file_across_cores(
    spark, tmp_path, read, lines
):
    n_cores = spark.sparkContext.defaultParallelism
    write_file(tmp_path / "large.gz", lines)
    partition_sizes = [
        n
        for _, n in to_tuples(
            read(spark, tmp_path).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 5000 and max(partition_sizes) <= 2 * 5000 / n_cores
