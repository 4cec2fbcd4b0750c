WITH outcomes AS (
    SELECT id_pedido, count(*) FILTER (status) > 0 AS approved,
        count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) > 0 AS declined
    FROM pagamentos
    GROUP BY id_pedido
), known AS (
    SELECT * FROM pedidos
    WHERE id_cliente IS NOT NULL AND id_pedido IS NOT NULL AND data_criacao IS NOT NULL
), firsts AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY data_criacao, id_pedido) = 1
), customers AS (
    SELECT *, EXISTS (
        SELECT 1 FROM known later
        WHERE later.id_cliente = f.id_cliente AND later.id_pedido <> f.id_pedido
            AND later.data_criacao > f.data_criacao
            AND later.data_criacao <= f.data_criacao + INTERVAL 2160 HOUR) AS returned
    FROM firsts f
)
SELECT strftime(data_criacao AT TIME ZONE 'UTC', '%Y-%m') AS cohort_month,
    CASE WHEN declined AND approved THEN 'recovered' WHEN declined THEN 'lost'
        WHEN approved THEN 'approved' ELSE 'other' END AS experience,
    count(*) AS n_customers, count(*) FILTER (returned) AS n_returned,
    n_returned / n_customers AS return_rate
FROM customers LEFT JOIN outcomes USING (id_pedido)
GROUP BY 1, 2
