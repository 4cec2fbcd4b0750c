WITH payment_records AS (
    SELECT *, if(json_valid(texto), texto, 'null') AS doc
    FROM pagamentos_json_triagem
    WHERE trim(texto, ' ') <> ''
), judged_payments AS (
    SELECT *, CASE
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, '$.valor_pagamento') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            THEN 'valor_pagamento'
        WHEN json_type(doc, '$.status') NOT IN ('NULL', 'BOOLEAN') THEN 'status'
        WHEN (doc ->> 'data_processamento') NOT LIKE '____-__-__%'
            OR (doc ->> 'data_processamento') IS NOT NULL
            AND TRY_CAST(doc ->> 'data_processamento' AS TIMESTAMPTZ) IS NULL
            THEN 'data_processamento'
        WHEN json_type(doc, '$.avaliacao_fraude') NOT IN ('NULL', 'OBJECT') THEN 'avaliacao_fraude'
        WHEN json_type(doc, '$.avaliacao_fraude.fraude') NOT IN ('NULL', 'BOOLEAN') THEN 'fraude'
        WHEN json_type(doc, '$.avaliacao_fraude.score')
            NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN 'score' END AS reason
    FROM payment_records
)
SELECT arquivo, num_linha, reason, texto
FROM judged_payments
WHERE reason IS NOT NULL
