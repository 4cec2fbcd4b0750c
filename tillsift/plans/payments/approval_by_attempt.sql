WITH attempts AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_pedido
        ORDER BY data_processamento, status, forma_pagamento NULLS FIRST) AS place
    FROM (SELECT DISTINCT id_pedido, data_processamento, status, forma_pagamento FROM pagamentos)
    WHERE id_pedido IS NOT NULL AND data_processamento IS NOT NULL AND status IS NOT NULL
), histories AS (
    SELECT id_pedido, min(forma_pagamento) FILTER (place = 1) AS first_method,
        min(place) FILTER (status) AS approved_place, max(place) AS last_place
    FROM attempts
    GROUP BY id_pedido
)
SELECT first_method, least(place, 10)::INTEGER AS attempt_no, count(*) AS n_attempts,
    count(*) FILTER (status) AS n_approved,
    count(*) FILTER (NOT status AND place = last_place) AS n_gave_up,
    n_approved / n_attempts AS approval_rate
FROM attempts JOIN histories USING (id_pedido)
WHERE place <= coalesce(approved_place, last_place)
GROUP BY 1, 2
