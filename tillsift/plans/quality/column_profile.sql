WITH order_texts AS (
    SELECT COLUMNS(*)::VARCHAR, 1 AS n
    FROM (SELECT * REPLACE (valor_unitario + 0.0::FLOAT AS valor_unitario) FROM pedidos)
    UNION ALL BY NAME
    SELECT 0 AS n
), payment_texts AS (
    SELECT id_pedido, forma_pagamento, (valor_pagamento + 0.0::FLOAT)::VARCHAR AS valor_pagamento,
        status::VARCHAR AS status, data_processamento::VARCHAR AS data_processamento,
        avaliacao_fraude.fraude::VARCHAR AS "avaliacao_fraude.fraude",
        (avaliacao_fraude.score + 0.0::FLOAT)::VARCHAR AS "avaliacao_fraude.score", 1 AS n
    FROM pagamentos
    UNION ALL BY NAME
    SELECT 0 AS n
), cells AS (
    SELECT 'pedidos' AS table_name, *
    FROM order_texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'pagamentos', *
    FROM payment_texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE n)))
), counts AS (
    SELECT table_name, column_name, value, sum(n) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null, count(value) AS n_distinct,
    coalesce(max(n) FILTER (value IS NOT NULL), 0)::BIGINT AS top_count
FROM counts
GROUP BY table_name, column_name
