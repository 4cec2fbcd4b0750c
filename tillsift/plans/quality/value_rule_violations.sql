SELECT 'order_id' AS rule_name, count(*) AS n_checked,
    count(*) - count(*) FILTER (trim(id_pedido, ' ') <> '') AS n_failed FROM pedidos
UNION ALL
SELECT 'order_price', count(*),
    count(*) - count(*) FILTER (isfinite(valor_unitario) AND valor_unitario > 0) FROM pedidos
UNION ALL
SELECT 'order_quantity', count(*),
    count(*) - count(*) FILTER (quantidade > 0) FROM pedidos
UNION ALL
SELECT 'order_time', count(*),
    count(*) - count(*) FILTER (data_criacao IS NOT NULL) FROM pedidos
UNION ALL
SELECT 'order_uf', count(*),
    count(*) - count(*) FILTER (uf IN (SELECT uf FROM estados)) FROM pedidos
UNION ALL
SELECT 'payment_id', count(*),
    count(*) - count(*) FILTER (trim(id_pedido, ' ') <> '') FROM pagamentos
UNION ALL
SELECT 'payment_amount', count(*),
    count(*) - count(*) FILTER (isfinite(valor_pagamento) AND valor_pagamento > 0) FROM pagamentos
UNION ALL
SELECT 'payment_status', count(*),
    count(*) - count(*) FILTER (status IS NOT NULL) FROM pagamentos
UNION ALL
SELECT 'payment_verdict', count(*),
    count(*) - count(*) FILTER (avaliacao_fraude.fraude IS NOT NULL) FROM pagamentos
UNION ALL
SELECT 'payment_score', count(*),
    count(*) - count(*) FILTER (avaliacao_fraude.score BETWEEN 0 AND 1) FROM pagamentos
