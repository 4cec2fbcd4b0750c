SELECT time_bucket(INTERVAL 15 MINUTE, data_processamento) - to_minutes(15 * range) AS window_start,
    forma_pagamento, count(*) AS n_payments,
    count(*) FILTER (NOT status AND NOT avaliacao_fraude.fraude) AS n_false_declines,
    n_false_declines / n_payments AS rate
FROM pagamentos, range(4)
WHERE data_processamento IS NOT NULL
GROUP BY 1, 2
