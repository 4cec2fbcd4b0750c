WITH charges AS (
    SELECT DISTINCT id_pedido, valor_pagamento, data_processamento AS charged_at
    FROM pagamentos
    WHERE status AND id_pedido IS NOT NULL AND data_processamento IS NOT NULL
        AND isfinite(valor_pagamento) AND valor_pagamento > 0
)
SELECT *,
    lag(charged_at) OVER (PARTITION BY id_pedido, valor_pagamento ORDER BY charged_at)
        AS previous_at
FROM charges
QUALIFY epoch_us(charged_at) - epoch_us(previous_at) <= 600000000
