WITH unidentified AS (
    SELECT DISTINCT forma_pagamento, valor_pagamento, data_processamento,
        TRY_CAST(round(valor_pagamento::DOUBLE * 100) AS BIGINT) AS cents
    FROM pagamentos
    WHERE id_pedido IS NULL AND status AND data_processamento IS NOT NULL AND cents > 0
), unpaid AS (
    SELECT id_pedido, data_criacao,
        TRY_CAST(round(valor_unitario::DOUBLE * quantidade * 100) AS BIGINT) AS cents
    FROM pedidos ANTI JOIN (FROM pagamentos WHERE status) USING (id_pedido)
    WHERE id_pedido IS NOT NULL
), matched AS (
    SELECT forma_pagamento, valor_pagamento, data_processamento,
        count(DISTINCT id_pedido) AS n_candidates,
        first(id_pedido ORDER BY data_criacao DESC, id_pedido) AS likely_order_id
    FROM unidentified LEFT JOIN unpaid ON unpaid.cents = unidentified.cents
        AND data_criacao BETWEEN data_processamento - INTERVAL 72 HOURS AND data_processamento
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM pagamentos WHERE id_pedido = likely_order_id AND NOT status AND NOT avaliacao_fraude.fraude
) AS wrongly_declined
FROM matched
