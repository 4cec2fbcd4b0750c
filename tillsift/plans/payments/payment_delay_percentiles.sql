WITH created AS (
    SELECT id_pedido, min(data_criacao) AS created_at FROM pedidos GROUP BY id_pedido
), delays AS (
    SELECT *, (epoch_us(data_processamento) - epoch_us(created_at)) / 1e6 AS delay
    FROM pagamentos JOIN created USING (id_pedido)
)
SELECT forma_pagamento, status, count(*) AS n_payments, count(*) FILTER (delay < 0) AS n_negative,
    list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list_sort(list(delay))[(count(*) * 90 + 99) // 100] AS p90_seconds,
    list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_seconds
FROM delays
WHERE delay IS NOT NULL
GROUP BY forma_pagamento, status
