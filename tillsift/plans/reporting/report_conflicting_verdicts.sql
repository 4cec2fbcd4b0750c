WITH judged AS (
    SELECT *, avaliacao_fraude.fraude AS flagged,
        NOT status AND NOT avaliacao_fraude.fraude AS wrongly_declined
    FROM pagamentos
)
SELECT id_pedido,
    count(*) FILTER (wrongly_declined) AS n_false_declines,
    count(*) FILTER (flagged) AS n_flagged,
    min(data_processamento) FILTER (wrongly_declined) AS first_false_decline_at,
    min(data_processamento) FILTER (flagged) AS first_flagged_at,
    count(*) FILTER (flagged AND status) > 0 AS flagged_approved
FROM judged
WHERE id_pedido IN (SELECT id_pedido FROM pedidos WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025)
GROUP BY id_pedido
HAVING n_false_declines > 0 AND n_flagged > 0
