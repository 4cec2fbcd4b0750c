WITH scored AS (
    SELECT forma_pagamento, avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score
    FROM pagamentos
    WHERE fraude IS NOT NULL AND score BETWEEN 0 AND 1
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY forma_pagamento ORDER BY score)
        + (count(*) OVER (PARTITION BY forma_pagamento, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT forma_pagamento, count(*) FILTER (fraude) AS n_fraud,
    count(*) FILTER (NOT fraude) AS n_legit,
    (sum(mid_rank) FILTER (fraude) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0)
        AS auc
FROM ranked
GROUP BY forma_pagamento
