WITH order_fields AS (
    SELECT recebido_em, list_transform(
        regexp_extract_all(';' || texto, ';("(?:\\.|[^"\\])*"|[^;]*)', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '')) AS f
    FROM pedidos_csv
    WHERE trim(texto, ' ') <> ''
    QUALIFY num_linha > min(num_linha) OVER (PARTITION BY arquivo)
), feed_orders AS (
    SELECT f[1] AS id_pedido, recebido_em,
        regexp_replace(f[5], '(T[0-9:.]+)$', '\1Z')::TIMESTAMPTZ AT TIME ZONE 'UTC' AS created
    FROM order_fields
), payment_records AS (
    SELECT recebido_em, nullif(trim(texto, ' '), '') AS doc FROM pagamentos_json
), declines AS (
    SELECT doc ->> 'id_pedido' AS id_pedido, recebido_em
    FROM payment_records
    WHERE (doc ->> 'status') = 'false' AND (doc ->> '$.avaliacao_fraude.fraude') = 'false'
), days AS (
    SELECT strftime(created, '%Y-%m') AS order_month,
        (greatest(o.recebido_em, d.recebido_em) AT TIME ZONE 'UTC')::DATE AS arrival_date,
        count(*) AS n_rows
    FROM feed_orders o JOIN declines d USING (id_pedido)
    WHERE year(created) = 2025
    GROUP BY ALL
)
SELECT *, sum(n_rows) OVER (PARTITION BY order_month ORDER BY arrival_date)
    / sum(n_rows) OVER (PARTITION BY order_month) AS complete_share
FROM days
