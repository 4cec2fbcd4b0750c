WITH payment_records AS (
    SELECT * REPLACE (nullif(trim(texto, ' '), '') AS texto)
    FROM pagamentos_json
    WHERE trim(texto, ' ') <> ''
), feed_payments AS (
    SELECT texto ->> 'id_pedido' AS id_pedido, texto ->> 'forma_pagamento' AS forma_pagamento,
        (texto ->> 'valor_pagamento')::FLOAT AS valor_pagamento,
        (texto ->> 'status')::BOOLEAN AS status,
        CAST(regexp_replace(texto ->> 'data_processamento', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)
            AS data_processamento,
        (texto ->> '$.avaliacao_fraude.fraude')::BOOLEAN AS fraude,
        (texto ->> '$.avaliacao_fraude.score')::FLOAT AS score, recebido_em
    FROM payment_records
)
SELECT (data_processamento AT TIME ZONE 'UTC')::DATE AS pay_date, count(*) AS n_payments,
    count(*) FILTER (recebido_em > data_processamento + INTERVAL 1080 HOUR) AS n_late,
    count(*) FILTER (NOT status AND NOT fraude) AS n_false_declines
FROM feed_payments
GROUP BY pay_date
