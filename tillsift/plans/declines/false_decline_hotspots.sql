WITH cases AS (
    SELECT id_pedido, uf, produto, forma_pagamento,
        count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) > 0 AS hit
    FROM pedidos JOIN pagamentos USING (id_pedido)
    WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
        AND uf IS NOT NULL AND produto IS NOT NULL AND forma_pagamento IS NOT NULL
    GROUP BY ALL
), overall AS (
    SELECT count(*) AS all_cases, count(*) FILTER (hit) AS all_hit FROM cases
), segments AS (
    SELECT uf, produto, forma_pagamento, count(*) AS n_cases, count(*) FILTER (hit) AS n_hit
    FROM cases
    GROUP BY CUBE (uf, produto, forma_pagamento)
)
SELECT segments.*, (n_hit / n_cases) / (all_hit / all_cases) AS lift
FROM segments, overall
WHERE coalesce(uf, produto, forma_pagamento) IS NOT NULL AND n_cases >= 20 AND n_hit > 0
    AND 4 * n_hit::HUGEINT * all_cases >= 5 * all_hit::HUGEINT * n_cases
