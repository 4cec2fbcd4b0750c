WITH o AS (
    SELECT id_pedido, count(*) AS n FROM pedidos WHERE id_pedido IS NOT NULL GROUP BY ALL
), p AS (
    SELECT id_pedido, count(*) AS n FROM pagamentos WHERE id_pedido IS NOT NULL GROUP BY ALL
)
SELECT coalesce(o.n, 0) AS n_order_rows, coalesce(p.n, 0) AS n_payment_rows, count(*) AS n_ids,
    n_ids * n_order_rows * n_payment_rows AS n_pairs, min(id_pedido) AS example_id
FROM o FULL JOIN p USING (id_pedido)
GROUP BY 1, 2
