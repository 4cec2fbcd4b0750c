WITH days AS (
    SELECT forma_pagamento, (data_processamento AT TIME ZONE 'UTC')::DATE AS pay_date,
        count(*) AS n_payments,
        count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) AS n_false_declines
    FROM pagamentos
    WHERE data_processamento IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT sum(e.n_false_declines) / sum(e.n_payments)
        FROM days e
        WHERE e.forma_pagamento IS NOT DISTINCT FROM d.forma_pagamento
            AND e.pay_date BETWEEN d.pay_date - 28 AND d.pay_date - 1) AS baseline_rate
    FROM days d
)
SELECT *,
    n_payments * baseline_rate + 3 * sqrt(n_payments * baseline_rate * (1 - baseline_rate))
        AS upper_limit,
    coalesce(n_false_declines - upper_limit > 0.000001, false) AS is_spike
FROM compared
