WITH order_records AS (
    SELECT * FROM pedidos_csv_triagem
    WHERE trim(texto, ' ') <> ''
    QUALIFY num_linha > min(num_linha) OVER (PARTITION BY arquivo)
), order_fields AS (
    SELECT *, list_transform(
        regexp_extract_all(';' || texto, ';("(?:\\.|[^"\\])*"|[^;]*)', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '')) AS f
    FROM order_records
), judged_orders AS (
    SELECT *, CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN NOT regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN 'valor_unitario'
        WHEN f[4] IS DISTINCT FROM TRY_CAST(f[4] AS BIGINT)::VARCHAR THEN 'quantidade'
        WHEN f[5] IS NOT NULL AND (f[5] LIKE '%/%' OR TRY_CAST(f[5] AS TIMESTAMPTZ) IS NULL)
            THEN 'data_criacao'
        WHEN f[7] IS DISTINCT FROM TRY_CAST(f[7] AS BIGINT)::VARCHAR THEN 'id_cliente' END AS reason
    FROM order_fields
)
SELECT arquivo, num_linha, reason, texto
FROM judged_orders
WHERE reason IS NOT NULL
