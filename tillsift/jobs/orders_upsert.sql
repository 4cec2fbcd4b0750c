WITH latest AS (
    SELECT * FROM pedidos_correcoes
    WHERE id_pedido IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_pedido ORDER BY registrado_em DESC, id_correcao DESC)
)
SELECT id_pedido, produto, valor_unitario, quantidade, data_criacao, uf, id_cliente, id_correcao
FROM latest
WHERE NOT cancelado
UNION ALL
SELECT *, NULL FROM pedidos ANTI JOIN latest USING (id_pedido)
