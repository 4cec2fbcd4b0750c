WITH outcomes AS (
    SELECT id_pedido, count(*) FILTER (status) > 0 AS approved,
        count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) > 0 AS declined
    FROM pagamentos
    GROUP BY id_pedido
), placed AS (
    SELECT id_cliente, produto, id_pedido, min(data_criacao) AS ordered_at
    FROM pedidos
    WHERE id_cliente IS NOT NULL AND produto IS NOT NULL
        AND id_pedido IS NOT NULL AND data_criacao IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, lag(declined AND NOT approved) OVER w
        AND lag(ordered_at) OVER w >= ordered_at - INTERVAL 48 HOUR AS continues
    FROM placed LEFT JOIN outcomes USING (id_pedido)
    WINDOW w AS (PARTITION BY id_cliente, produto ORDER BY ordered_at, id_pedido)
), chained AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY id_cliente, produto ORDER BY ordered_at, id_pedido) AS chain_no
    FROM linked
)
SELECT id_cliente, produto, first(id_pedido ORDER BY ordered_at, id_pedido) AS first_order_id,
    min(ordered_at) AS started_at, max(ordered_at) AS ended_at, count(*) AS n_orders,
    last(coalesce(approved, false) ORDER BY ordered_at, id_pedido) AS recovered
FROM chained
GROUP BY id_cliente, produto, chain_no
HAVING n_orders > 1
