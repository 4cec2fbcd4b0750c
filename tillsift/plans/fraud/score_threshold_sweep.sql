WITH scored AS (
    SELECT forma_pagamento, avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score
    FROM pagamentos
    WHERE fraude IS NOT NULL AND score BETWEEN 0 AND 1
), decisions AS (
    SELECT range::INTEGER AS threshold_pct, fraude,
        round(score::DOUBLE * 10000) >= 100 * range AS blocked
    FROM range(101) LEFT JOIN scored ON true
)
SELECT threshold_pct,
    count(*) FILTER (fraude AND blocked) AS n_fraud_blocked,
    count(*) FILTER (fraude AND NOT blocked) AS n_fraud_passed,
    count(*) FILTER (NOT fraude AND blocked) AS n_legit_blocked,
    count(*) FILTER (NOT fraude AND NOT blocked) AS n_legit_passed,
    n_fraud_blocked / nullif(n_fraud_blocked + n_legit_blocked, 0) AS block_precision,
    n_fraud_blocked / nullif(n_fraud_blocked + n_fraud_passed, 0) AS fraud_recall
FROM decisions
GROUP BY threshold_pct
