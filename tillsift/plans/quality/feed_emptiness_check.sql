WITH lines AS (
    SELECT 'pedidos' AS feed, *, trim(texto, ' ') <> '' AND num_linha >
        min(num_linha) FILTER (trim(texto, ' ') <> '') OVER (PARTITION BY arquivo) AS is_record
    FROM pedidos_csv
    UNION ALL
    SELECT 'pagamentos', *, trim(texto, ' ') <> '' FROM pagamentos_json
), counts AS (
    SELECT feed, arquivo, count(*) FILTER (is_record) AS n_records FROM lines GROUP BY ALL
    UNION ALL
    SELECT 'pedidos', NULL, count(*) FROM lines WHERE is_record AND feed = 'pedidos'
    UNION ALL
    SELECT 'pagamentos', NULL, count(*) FROM lines WHERE is_record AND feed = 'pagamentos'
)
SELECT *, n_records = 0 AS is_empty
FROM counts
