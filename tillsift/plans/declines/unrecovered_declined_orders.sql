WITH declined AS (
    SELECT id_pedido, count(*) AS n_false_declines, max(data_processamento) AS last_declined_at
    FROM pagamentos
    WHERE NOT status AND NOT avaliacao_fraude.fraude
    GROUP BY id_pedido
), approvals AS (
    SELECT id_pedido FROM pagamentos WHERE status
)
SELECT id_pedido, id_cliente, uf, valor_unitario::DOUBLE * quantidade AS valor_total,
    data_criacao AS data_pedido, n_false_declines, last_declined_at
FROM pedidos JOIN declined USING (id_pedido) ANTI JOIN approvals USING (id_pedido)
WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
