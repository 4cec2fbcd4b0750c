WITH placed AS (
    SELECT DISTINCT id_pedido, data_criacao, data_criacao + INTERVAL 72 HOUR AS deadline
    FROM pedidos
    WHERE id_pedido IS NOT NULL AND data_criacao IS NOT NULL
)
SELECT o.id_pedido, data_criacao, deadline, count(p.id_pedido) AS n_payments,
    count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) AS n_false_declines
FROM placed o LEFT JOIN pagamentos p
    ON p.id_pedido = o.id_pedido AND data_processamento BETWEEN data_criacao AND deadline
GROUP BY ALL
HAVING count(*) FILTER (status) = 0
