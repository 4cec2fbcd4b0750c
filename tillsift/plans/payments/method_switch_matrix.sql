WITH attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_pedido
        ORDER BY data_processamento, status, forma_pagamento NULLS FIRST) AS place
    FROM (SELECT DISTINCT id_pedido, data_processamento, status, forma_pagamento FROM pagamentos)
    WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL AND status IS NOT NULL
)
SELECT declined.forma_pagamento AS from_method, retry.forma_pagamento AS to_method,
    count(*) AS n_retries, count(*) FILTER (retry.status) AS n_approved,
    n_approved / n_retries AS approval_rate
FROM attempts declined JOIN attempts retry
    ON retry.id_pedido = declined.id_pedido AND retry.place = declined.place + 1
WHERE NOT declined.status
GROUP BY 1, 2
