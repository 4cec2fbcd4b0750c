WITH declines AS (
    SELECT * FROM pagamentos WHERE NOT status AND NOT avaliacao_fraude.fraude
), affected AS (
    SELECT *, TRY_CAST(round(valor_unitario::DOUBLE * quantidade * 100) AS BIGINT) AS cents
    FROM pedidos SEMI JOIN declines USING (id_pedido)
    WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
), customers AS (
    SELECT id_cliente, count(*) AS n_orders, sum(cents)::BIGINT AS declined_cents
    FROM affected
    WHERE id_cliente IS NOT NULL AND cents > 0
    GROUP BY id_cliente
)
SELECT *, row_number() OVER ranked AS rank_no,
    sum(declined_cents) OVER ranked / sum(declined_cents) OVER () AS cumulative_share
FROM customers
WINDOW ranked AS (ORDER BY declined_cents DESC, id_cliente)
