WITH firsts AS (
    SELECT id_pedido, data_processamento AS declined_at, forma_pagamento AS declined_method
    FROM pagamentos
    WHERE NOT status AND NOT avaliacao_fraude.fraude
        AND id_pedido IS NOT NULL AND data_processamento IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_pedido ORDER BY data_processamento, forma_pagamento NULLS FIRST) = 1
), matched AS (
    SELECT *, (
        SELECT min(data_processamento) FROM pagamentos p
        WHERE p.id_pedido = f.id_pedido AND status AND data_processamento >= declined_at
    ) AS approved_at, (SELECT max(data_processamento) FROM pagamentos) AS latest_at
    FROM firsts f
), watched AS (
    SELECT declined_method, approved_at IS NOT NULL AS recovered,
        (epoch_us(coalesce(approved_at, latest_at)) - epoch_us(declined_at)) // 3600000000 + 1
            AS last_hour
    FROM matched
), hours AS (
    SELECT declined_method, hour_no::INTEGER AS hour_no, count(*) AS n_waiting,
        count(*) FILTER (recovered AND last_hour = hour_no) AS n_recovered
    FROM watched JOIN range(1, 169) AS r(hour_no) ON hour_no <= last_hour
    GROUP BY ALL
)
SELECT *, 1 - product(1 - n_recovered / n_waiting)
    OVER (PARTITION BY declined_method ORDER BY hour_no) AS recovered_share
FROM hours
WHERE n_recovered > 0
