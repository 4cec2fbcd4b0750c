WITH declines AS (
    SELECT id_pedido, data_processamento AS t, avaliacao_fraude.fraude AS fraude,
        lag(data_processamento) OVER (PARTITION BY id_pedido ORDER BY data_processamento)
            AS previous
    FROM pagamentos
    WHERE NOT status AND id_pedido IS NOT NULL AND data_processamento IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (t > previous + INTERVAL 600 SECOND)
        OVER (PARTITION BY id_pedido ORDER BY t) AS run_no
    FROM declines
)
SELECT id_pedido, min(t) AS started_at, max(t) AS ended_at, count(*) AS n_declines,
    count(*) FILTER (NOT fraude) AS n_legitimate
FROM runs
GROUP BY id_pedido, run_no
HAVING n_declines >= 3
