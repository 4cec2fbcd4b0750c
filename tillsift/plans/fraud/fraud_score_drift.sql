WITH scored AS (
    SELECT forma_pagamento, strftime(data_processamento AT TIME ZONE 'UTC', '%Y-%m') AS month,
        least(round(avaliacao_fraude.score::DOUBLE * 10000)::BIGINT // 1000, 9) AS bin
    FROM pagamentos
    WHERE forma_pagamento IS NOT NULL AND avaliacao_fraude.score BETWEEN 0 AND 1
), grid AS (
    SELECT DISTINCT forma_pagamento, month AS pay_month, range AS grid_bin
    FROM scored, range(10)
    WHERE month >= '2025'
), shares AS (
    SELECT forma_pagamento, pay_month, count(*) FILTER (month = pay_month) AS n_scores,
        count(*) FILTER (month LIKE '2024%') AS n_baseline,
        (count(*) FILTER (month = pay_month AND bin = grid_bin) + 1) / (n_scores + 10) AS a,
        (count(*) FILTER (month LIKE '2024%' AND bin = grid_bin) + 1) / (n_baseline + 10) AS b
    FROM grid JOIN scored USING (forma_pagamento)
    GROUP BY forma_pagamento, pay_month, grid_bin
)
SELECT forma_pagamento, pay_month, n_scores, n_baseline,
    if(n_baseline > 0, sum((a - b) * ln(a / b)), NULL) AS psi
FROM shares
GROUP BY forma_pagamento, pay_month, n_scores, n_baseline
