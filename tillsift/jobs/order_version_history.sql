WITH versions AS (
    SELECT DISTINCT *, 0 AS version_no, false AS cancelado, NULL::TIMESTAMPTZ AS valid_from
    FROM pedidos
    WHERE id_pedido IS NOT NULL
    UNION ALL
    SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente,
        (row_number() OVER (PARTITION BY id_pedido ORDER BY registrado_em, id_correcao))::INTEGER,
        cancelado, registrado_em
    FROM (SELECT DISTINCT * FROM pedidos_correcoes WHERE id_pedido IS NOT NULL)
)
SELECT v.*, successor.valid_from AS valid_to, valid_to IS NULL AND NOT v.cancelado AS is_current
FROM versions v LEFT JOIN versions successor
    ON successor.id_pedido = v.id_pedido AND successor.version_no = v.version_no + 1
