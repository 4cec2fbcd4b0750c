WITH days AS (
    SELECT upper(trim(forma_pagamento, ' ')) AS method,
        (data_processamento AT TIME ZONE 'UTC')::DATE AS pay_date, count(DISTINCT id_pedido) AS n,
        count(DISTINCT id_pedido) FILTER (NOT status AND NOT avaliacao_fraude.fraude) AS k
    FROM pagamentos
    WHERE data_processamento IS NOT NULL AND id_pedido IS NOT NULL AND method <> ''
    GROUP BY ALL
), compared AS (
    SELECT d.method, d.pay_date, d.n, d.k, sum(e.k) / sum(e.n) AS baseline,
        (sum(e.k) + d.k) / (sum(e.n) + d.n) AS pooled
    FROM days d JOIN days e
        ON e.method = d.method AND e.pay_date BETWEEN d.pay_date - 28 AND d.pay_date - 1
    GROUP BY d.method, d.pay_date, d.n, d.k
), bad_days AS (
    SELECT *, lag(pay_date) OVER (PARTITION BY method ORDER BY pay_date) AS previous_date
    FROM compared
    WHERE k >= 3 AND k / n > baseline
        AND pow(pow(pooled * n / k, k / n) * pow((1 - pooled) * n / (n - k), 1 - k / n), n) < 0.001
), dated AS (
    SELECT *, max(if(previous_date = pay_date - 1, NULL, pay_date))
        OVER (PARTITION BY method ORDER BY pay_date) AS first_date
    FROM bad_days
)
SELECT method AS forma_pagamento, first_date, max(pay_date) AS last_date, sum(n)::BIGINT AS n_orders,
    sum(k)::BIGINT AS n_declined_orders, sum(k - n * baseline) AS n_excess
FROM dated
GROUP BY ALL
