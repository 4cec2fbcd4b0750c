-- DuckDB's upper() does not turn ß into SS, as Unicode does.
WITH cells AS (
    SELECT nullif(upper(replace(trim(forma_pagamento, ' '), 'ß', 'SS')), '') AS method, status,
        avaliacao_fraude.fraude AS fraude,
        count(*) AS n_payments, sum(valor_pagamento::DOUBLE) AS total_amount
    FROM pagamentos
    GROUP BY ALL
)
SELECT *, n_payments / sum(n_payments) OVER (PARTITION BY method) AS share_of_method
FROM cells
