WITH sales AS (
    SELECT forma_pagamento, avaliacao_fraude.fraude AS is_fraud, id_pedido,
        if(id_pedido IS NULL, {t: data_processamento, v: valor_pagamento, a: avaliacao_fraude}, NULL),
        min(round(avaliacao_fraude.score::DOUBLE * 10000)) AS points,
        max(round(valor_pagamento::DOUBLE * 100)::BIGINT) AS cents
    FROM pagamentos
    WHERE avaliacao_fraude.fraude IS NOT NULL AND avaliacao_fraude.score BETWEEN 0 AND 1
        AND valor_pagamento > 0 AND isfinite(valor_pagamento)
    GROUP BY ALL
), margins AS (
    SELECT id_pedido, max(margem_pct) AS pct FROM pedidos JOIN margens USING (produto) GROUP BY ALL
), tried AS (
    SELECT *, unnest(range(102))::INTEGER AS threshold_pct
    FROM sales LEFT JOIN margins USING (id_pedido)
), judged AS (
    SELECT *, if(is_fraud AND points < 100 * threshold_pct, cents, 0) AS passed,
        if(NOT is_fraud AND points >= 100 * threshold_pct, cents, 0) AS blocked
    FROM tried
), costs AS (
    SELECT forma_pagamento, threshold_pct, sum(passed)::BIGINT AS fraud_cents_passed,
        sum(blocked)::BIGINT AS legit_cents_blocked,
        sum(passed * 100 + blocked * coalesce(pct, 20)) / 100 AS cost_cents
    FROM judged
    GROUP BY ALL
)
SELECT * FROM costs
QUALIFY row_number() OVER (PARTITION BY forma_pagamento ORDER BY cost_cents, threshold_pct) = 1
