WITH spellings AS (
    SELECT id_pedido, translate(trim(id_pedido, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id
    FROM pedidos
), orphans AS (
    SELECT id_pedido, translate(trim(id_pedido, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id,
        count(*) AS n_payments,
        count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) AS n_false_declines,
        coalesce(sum(valor_pagamento::DOUBLE) FILTER (status), 0) AS approved_amount
    FROM pagamentos ANTI JOIN pedidos USING (id_pedido)
    WHERE id_pedido IS NOT NULL
    GROUP BY id_pedido
)
SELECT * EXCLUDE plain_id,
    (SELECT min(id_pedido) FROM spellings s WHERE s.plain_id = orphans.plain_id) AS likely_order_id
FROM orphans
