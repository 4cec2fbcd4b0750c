WITH lines AS (
    SELECT 'pedidos' AS feed, *, trim(texto, ' ') <> '' AND num_linha >
        min(num_linha) FILTER (trim(texto, ' ') <> '') OVER (PARTITION BY arquivo) AS is_record
    FROM pedidos_csv
    UNION ALL
    SELECT 'pagamentos', *, trim(texto, ' ') <> '' FROM pagamentos_json
), files AS (
    SELECT feed, arquivo, row_number() OVER (ORDER BY min(recebido_em), arquivo) AS file_no
    FROM lines
    GROUP BY feed, arquivo
), traced AS (
    SELECT *, min(file_no) FILTER (is_record) OVER (PARTITION BY feed, texto) AS first_file_no
    FROM lines JOIN files USING (feed, arquivo)
)
SELECT feed, arquivo, count(*) FILTER (is_record) AS n_records,
    count(*) FILTER (is_record AND first_file_no < file_no) AS n_seen_before,
    n_records > 0 AND n_seen_before = n_records AS redelivered
FROM traced
GROUP BY feed, arquivo
