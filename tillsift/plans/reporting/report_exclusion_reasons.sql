WITH declined AS (
    SELECT id_pedido, avaliacao_fraude.fraude AS fraude FROM pagamentos WHERE NOT status
), reasons AS (
    SELECT uf, valor_unitario::DOUBLE * quantidade AS total,
        CASE WHEN data_criacao IS NULL THEN 'no_date'
            WHEN NOT year(data_criacao AT TIME ZONE 'UTC') = 2025 THEN 'other_year'
            WHEN id_pedido IS NULL THEN 'no_id'
            WHEN id_pedido IN (SELECT id_pedido FROM declined WHERE NOT fraude) THEN 'reported'
            WHEN id_pedido IN (SELECT id_pedido FROM declined WHERE fraude) THEN 'judged_fraud'
            WHEN id_pedido IN (SELECT id_pedido FROM declined) THEN 'no_verdict'
            WHEN id_pedido IN (SELECT id_pedido FROM pagamentos) THEN 'not_declined'
            ELSE 'no_payment' END AS reason
    FROM pedidos
)
SELECT uf, reason, count(*) AS n_orders, sum(total) AS total_value
FROM reasons
GROUP BY ALL
