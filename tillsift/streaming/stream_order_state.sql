WITH counts AS (
    SELECT id_pedido, count(*) AS n_payments,
        count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) AS n_false_declines,
        count(*) FILTER (status) > 0 AS ever_approved
    FROM pagamentos
    GROUP BY id_pedido
), latest AS (
    SELECT id_pedido, data_processamento AS last_processed_at, status AS last_status,
        forma_pagamento AS last_method
    FROM pagamentos
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_pedido
        ORDER BY data_processamento DESC NULLS LAST, status DESC NULLS LAST,
            forma_pagamento DESC NULLS LAST)
)
SELECT *
FROM counts JOIN latest USING (id_pedido)
