WITH months AS (
    SELECT strftime(data_criacao AT TIME ZONE 'UTC', '%Y-%m') AS order_month, uf, forma_pagamento,
        count(*) AS n_payments,
        count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) AS n_false_declines,
        n_false_declines / n_payments AS rate
    FROM pedidos JOIN pagamentos USING (id_pedido)
    WHERE data_criacao IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT m.*, earlier.rate AS rate_year_before
FROM months m LEFT JOIN months earlier
    ON earlier.uf IS NOT DISTINCT FROM m.uf
    AND earlier.forma_pagamento IS NOT DISTINCT FROM m.forma_pagamento
    AND earlier.order_month = (m.order_month[:4]::INTEGER - 1) || m.order_month[5:]
