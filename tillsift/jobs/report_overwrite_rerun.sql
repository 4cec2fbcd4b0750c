WITH report AS (
    SELECT id_pedido, uf, forma_pagamento,
        valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido
    FROM pedidos JOIN pagamentos USING (id_pedido)
    WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
        AND NOT status AND NOT avaliacao_fraude.fraude
)
SELECT 2025 AS order_year, uf, count(*) AS n_rows, count(DISTINCT id_pedido) AS n_orders,
    sum(valor_total) AS total_value,
    min(data_pedido) AS first_order_at, max(data_pedido) AS last_order_at
FROM report
GROUP BY uf
