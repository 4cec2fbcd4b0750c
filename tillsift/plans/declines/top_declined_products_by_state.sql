WITH declines AS (
    SELECT * FROM pagamentos WHERE NOT status AND NOT avaliacao_fraude.fraude
), affected AS (
    SELECT *, valor_unitario::DOUBLE * quantidade AS total
    FROM pedidos SEMI JOIN declines USING (id_pedido)
    WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
)
SELECT uf, (row_number() OVER (PARTITION BY uf ORDER BY count(*) DESC, produto))::INT AS rank_no,
    produto, count(*) AS n_orders, sum(total) AS total_value
FROM affected
WHERE produto IS NOT NULL
GROUP BY uf, produto
QUALIFY rank_no <= 5
