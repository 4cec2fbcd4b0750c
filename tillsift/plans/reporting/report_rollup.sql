WITH report AS (
    SELECT id_pedido, uf, forma_pagamento,
        valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido
    FROM pedidos JOIN pagamentos USING (id_pedido)
    WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
        AND NOT status AND NOT avaliacao_fraude.fraude
), placed AS (
    SELECT * FROM report LEFT JOIN estados USING (uf)
)
SELECT (3 - bit_count(grouping(regiao, uf, forma_pagamento)))::INTEGER AS depth,
    regiao, uf, forma_pagamento,
    count(*) AS n_rows, count(DISTINCT id_pedido) AS n_orders, sum(valor_total) AS total_value
FROM placed
GROUP BY ROLLUP (regiao, uf, forma_pagamento)
