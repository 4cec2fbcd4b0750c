WITH declines AS (
    SELECT id_pedido, data_processamento AS declined_at, forma_pagamento AS declined_method
    FROM pagamentos
    WHERE NOT status AND NOT avaliacao_fraude.fraude
        AND id_pedido IS NOT NULL AND data_processamento IS NOT NULL
), approvals AS (
    SELECT id_pedido, data_processamento AS approved_at,
        list(forma_pagamento ORDER BY forma_pagamento NULLS FIRST)[1] AS approved_method
    FROM pagamentos
    WHERE status AND id_pedido IS NOT NULL AND data_processamento IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, approved_at, approved_method,
    (epoch_us(approved_at) - epoch_us(declined_at)) / 1e6 AS wait_seconds
FROM declines d ASOF LEFT JOIN approvals a
    ON a.id_pedido = d.id_pedido AND d.declined_at <= a.approved_at
