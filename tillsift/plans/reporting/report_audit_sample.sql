WITH report AS (
    SELECT id_pedido, uf, forma_pagamento,
        valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido
    FROM pedidos JOIN pagamentos USING (id_pedido)
    WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
        AND NOT status AND NOT avaliacao_fraude.fraude
), members AS (
    SELECT DISTINCT uf, forma_pagamento, id_pedido FROM report
)
SELECT *,
    (row_number() OVER (stratum ORDER BY sha256('audit:' || id_pedido)))::INTEGER AS draw_no,
    count(*) OVER stratum AS n_members,
    n_members / least(n_members, 5) AS weight
FROM members
WINDOW stratum AS (PARTITION BY uf, forma_pagamento)
QUALIFY draw_no <= 5
