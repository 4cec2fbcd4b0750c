WITH report AS (
    SELECT id_pedido, uf, forma_pagamento,
        valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido
    FROM pedidos JOIN pagamentos USING (id_pedido)
    WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
        AND NOT status AND NOT avaliacao_fraude.fraude
), numbered AS (
    SELECT row_number() OVER sorted AS row_no, *
    FROM report
    WINDOW sorted AS (ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido NULLS FIRST,
        id_pedido, valor_total NULLS FIRST)
)
SELECT row_no, row_number() OVER (PARTITION BY uf ORDER BY row_no) AS row_no_in_uf, * EXCLUDE row_no
FROM numbered
