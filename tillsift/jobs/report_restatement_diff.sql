WITH latest AS (
    SELECT * FROM pedidos_correcoes
    WHERE id_pedido IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_pedido ORDER BY registrado_em DESC, id_correcao DESC)
), corrected AS (
    SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente, id_correcao
    FROM latest
    WHERE NOT cancelado
    UNION ALL
    SELECT *, NULL FROM pedidos ANTI JOIN latest USING (id_pedido)
), published AS (
    SELECT id_pedido, uf, forma_pagamento,
        valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido
    FROM pedidos JOIN pagamentos USING (id_pedido)
    WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
        AND NOT status AND NOT avaliacao_fraude.fraude
), revised AS (
    SELECT id_pedido, uf, forma_pagamento,
        valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido
    FROM corrected JOIN pagamentos USING (id_pedido)
    WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
        AND NOT status AND NOT avaliacao_fraude.fraude
)
SELECT * EXCLUDE restated, count(*) FILTER (NOT restated) AS n_before,
    count(*) FILTER (restated) AS n_after
FROM (SELECT *, false AS restated FROM published UNION ALL SELECT *, true FROM revised)
GROUP BY ALL
HAVING n_before <> n_after
