"""Generate small random tables with a high proportion of edge cases.

Values are sampled from short lists to produce duplicate ids, tied timestamps and time gaps that
fall exactly on thresholds. The data is skewed: one id and one customer each account for about a
third of the rows.
"""

import math
import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

from tests.rows import (
    HEADER,
    at,
    correction,
    csv_line,
    make_feed_line_rows,
    json_line,
    order,
    payment,
    write_tables,
)

REGIONS = {"SP": "Sudeste", "RJ": "Sudeste", "BA": "Nordeste", "AC": "Norte"}
STATES = [*["SP"] * 6, "RJ", "RJ", "BA", "sp", "SP ", "", "XX", None]
PRODUCTS = [
    *["LAMP"] * 5,
    "FOGÃO",
    "FOGÃO",
    " lamp",
    "fogão",
    'TV 32"; LED',
    "ß",
    "",
    None,
]
MARGINS = {"LAMP": 35, "FOGÃO": None, "ß": -5, "": 0, "NEVER ORDERED": 50}
METHODS = [*["PIX"] * 4, "BOLETO", "BOLETO", "pix", "PIX ", "CARTÃO", "", None]
FINITE_AMOUNTS = [
    *[19.99] * 4,
    20.0,
    20.0,
    39.98,
    0.125,
    100.0,
    1999.0,
    0.0,
    -5.5,
    None,
]
AMOUNTS = [*FINITE_AMOUNTS * 4, math.nan, math.inf]
SCORES = [0.0, 0.1, 0.1, 0.29995, 0.3, 0.5, 0.75, 0.99, 1.0, -0.2, 1.5, None]
EDGE_CASE_IDS = [None, "", " ", "ID-1", "id-1 ", " id-2", "ïd-3"]

TIMESTAMPS = [
    "1969-12-31T23:59:59.500000",
    "2024-03-01T00:00:00",
    "2024-12-31T23:59:59.999999",
    "2025-01-01T00:00:00",
    "2025-01-01T02:50:00",
    "2025-03-01T00:00:00",
    "2025-03-01T00:00:00",
    "2025-09-23T23:50:00",
    "2025-10-01T00:00:00",
    "2025-12-31T23:59:59.999999",
    "2026-01-01T02:50:00",
]
TIME_GAPS = [
    *[timedelta(0)] * 4,
    timedelta(microseconds=1),
    timedelta(minutes=10),
    timedelta(minutes=10, microseconds=1),
    timedelta(minutes=20),
    *(timedelta(days=days) for days in (1, 2, 3, 7, 28, 30, 90)),
]
ARRIVAL_DATES = ["2025-01-15", "2025-04-15", "2025-07-01", "2025-07-01", "2026-02-01"]

# Synthetic, intentionally malformed lines.
BAD_ORDER_LINES = [
    HEADER,
    "id-1;LAMP;10.0;1;2025-03-01T00:00:00;SP",
    "id-1;LAMP;10.0;1;2025-03-01T00:00:00;SP;1;",
    "id-1;LAMP;12,50;2.0;2025-03-01T00:00:00;SP;1",
    "id-1;LAMP;10.0;9223372036854775808;2025-03-01T00:00:00;SP;1",
    "id-1;LAMP;10.0;1;2025-02-30T00:00:00;SP;1",
    "id-1;LAMP;10.0;1;09/03/2025;SP;1",
    "id-1;LAMP;10.0;1;2025-03-01T00:00:00;SP;someone",
    'stuck;"A;B,C";"1,5";3.0;01/03/2025;SP;CLI-7',
    "stuck;LAMP;1.234,5;1;30/02/2025;SP;1",
]
BAD_PAYMENT_LINES = [
    '{"id_pedido": "id-1", "status": fal',
    '  "status": false, "avaliacao_fraude": {"fraude": false}}',
    '{"id_pedido": "id-1"} and more',
    '[{"id_pedido": "id-1"}]',
    "connection reset",
    '{"id_pedido": "id-1", "valor_pagamento": "10.0", "status": 0}',
    '{"id_pedido": "id-1", "status": "false"}',
    '{"id_pedido": "id-1", "data_processamento": "09/03/2025"}',
    '{"id_pedido": "id-1", "status": false, "avaliacao_fraude": "none"}',
    '{"id_pedido": "id-1", "status": false, "avaliacao_fraude": {"fraude": 0}}',
    '{"id_pedido": "id-1", "status": false, "avaliacao_fraude": {"fraude": false, "score": "low"}}',
    '{"avaliacao_fraude": {"score": "0.5", "fraude" :"false"}, "status": 0, "id_pedido": "stuck"}',
    '{"id_pedido": "\\"status\\": 1,", "status": 1}',
    '{"id_pedido": "stuck", "status": 10}',
]


class _ShopDataGenerator:
    def __init__(self, n_ids: int, seed: int):
        self._n_ids = n_ids
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def _id(self, hot_share: float) -> str | None:
        regular_id = f"id-{self._random.randrange(self._n_ids)}"
        weights = [hot_share, 0.1, 0.9 - hot_share]
        return self._random.choices(
            ["stuck", self._pick(EDGE_CASE_IDS), regular_id], weights
        )[0]

    def _time(self, order_id: str | None) -> str | None:
        """Return a random timestamp, usually near others for the same id, or occasionally None."""
        if self._random.random() < 0.04:
            return None
        rng = (
            random.Random(str(order_id))
            if self._random.random() < 0.8
            else self._random
        )
        return (at(rng.choice(TIMESTAMPS)) + self._pick(TIME_GAPS)).isoformat()

    def order(self, amounts: list = FINITE_AMOUNTS) -> dict:
        order_id = self._id(hot_share=0.1)
        return order(
            order_id,
            created=self._time(order_id),
            uf=self._pick(STATES),
            price=self._pick(amounts),
            quantity=self._pick([1, 1, 1, 1, 2, 3, 0, -1, 500, None]),
            product=self._pick(PRODUCTS),
            customer=self._pick([None, *[7] * 40, *range(-2, 78)]),
        )

    def payment(self, amounts: list = FINITE_AMOUNTS) -> dict:
        order_id = self._id(hot_share=0.33)
        row = payment(
            order_id,
            processed=self._time(order_id),
            approved=self._pick([*[True] * 4, *[False] * 7, None]),
            fraud=self._pick([*[True] * 2, *[False] * 7, None]),
            method=self._pick(METHODS),
            amount=self._pick(amounts),
            score=self._pick(SCORES),
        )
        return row | {"avaliacao_fraude": None} if self._random.random() < 0.05 else row

    def correction(self, correction_id: int) -> dict:
        row = self.order() | {"id_pedido": self._id(hot_share=0.33)}
        return correction(
            correction_id, self._pick(TIMESTAMPS), row, self._random.random() < 0.25
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self._random.sample(rows, len(rows) // 10)

    def feed(
        self, make_line: Callable[[], str], header: list[str], bad_lines: list[str]
    ) -> list[dict]:
        if not self._n_ids:
            return []
        files = []
        for preamble in (header, ["", "  ", *header], [], header):
            body = self.with_repeats([make_line() for _ in range(self._n_ids // 3)]) + [
                "",
                "   ",
            ]
            body += bad_lines if len(files) % 2 else []
            files.append(
                [*preamble, make_line(), *self._random.sample(body, len(body))]
            )
        files += [files[0], header or [""], ["", " "]]
        return [
            row
            for file_index, lines in enumerate(files)
            for row in make_feed_line_rows(
                f"file-{file_index}.gz", lines, self._pick(ARRIVAL_DATES)
            )
        ]

    def order_feed(self, bad_lines: list[str]) -> list[dict]:
        return self.feed(lambda: csv_line(self.order()), [HEADER], bad_lines)

    def payment_feed(self, bad_lines: list[str]) -> list[dict]:
        return self.feed(lambda: json_line(self.payment()), [], bad_lines)


def write_edge_case_tables(data_dir: Path, n_orders: int, seed: int = 1) -> str:
    """Write all edge-case tables to ``data_dir`` and return its path."""
    generator = _ShopDataGenerator(n_orders // 2, seed)
    return write_tables(
        data_dir,
        pedidos=generator.with_repeats(
            [generator.order(AMOUNTS) for _ in range(n_orders)]
        ),
        pagamentos=generator.with_repeats(
            [generator.payment(AMOUNTS) for _ in range(2 * n_orders)]
        ),
        pedidos_correcoes=generator.with_repeats(
            [generator.correction(n) for n in range(n_orders // 3)]
        ),
        estados=[{"uf": uf, "regiao": region} for uf, region in REGIONS.items()],
        margens=[{"produto": name, "margem_pct": pct} for name, pct in MARGINS.items()],
        pedidos_csv=generator.order_feed([]),
        pagamentos_json=generator.payment_feed([]),
        pedidos_csv_triagem=generator.order_feed(BAD_ORDER_LINES),
        pagamentos_json_triagem=generator.payment_feed(BAD_PAYMENT_LINES),
    )
