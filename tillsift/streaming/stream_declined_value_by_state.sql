WITH declined AS (
    SELECT id_pedido, count(*) AS n_declines
    FROM pagamentos
    WHERE NOT status AND NOT avaliacao_fraude.fraude
    GROUP BY id_pedido
)
SELECT uf, count(*) AS n_orders, sum(n_declines)::BIGINT AS n_report_rows,
    sum(valor_unitario::DOUBLE * quantidade) AS total_value
FROM pedidos JOIN declined USING (id_pedido)
WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
GROUP BY uf
