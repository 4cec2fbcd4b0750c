WITH ids AS (
    SELECT id_pedido FROM pedidos UNION SELECT id_pedido FROM pagamentos
), dues AS (
    SELECT id_pedido, true AS ordered,
        max(TRY_CAST(round(valor_unitario::DOUBLE * quantidade * 100) AS BIGINT)) AS due_cents
    FROM pedidos
    GROUP BY id_pedido
), approvals AS (
    SELECT DISTINCT id_pedido, forma_pagamento, valor_pagamento, data_processamento
    FROM pagamentos
    WHERE status
), receipts AS (
    SELECT id_pedido, count(*) AS n,
        sum(TRY_CAST(round(valor_pagamento::DOUBLE * 100) AS BIGINT))::BIGINT AS cents
    FROM approvals
    GROUP BY id_pedido
)
SELECT id_pedido, due_cents, coalesce(cents, 0) AS paid_cents, coalesce(n, 0) AS n_approved,
    CASE WHEN ordered IS NULL THEN 'no_order'
        WHEN n_approved = 0 THEN 'unpaid'
        WHEN due_cents IS NULL THEN 'no_total'
        WHEN abs(paid_cents - due_cents) <= 1 THEN 'paid'
        WHEN paid_cents < due_cents THEN 'underpaid'
        ELSE 'overpaid' END AS settlement
FROM ids LEFT JOIN dues USING (id_pedido) LEFT JOIN receipts USING (id_pedido)
WHERE id_pedido IS NOT NULL
