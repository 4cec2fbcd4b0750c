WITH RECURSIVE slotted AS (
    SELECT id_cliente,
        dense_rank() OVER (
            ORDER BY produto, uf, date_trunc('hour', data_criacao AT TIME ZONE 'UTC')) AS slot,
        id_pedido IN (SELECT id_pedido FROM pagamentos WHERE avaliacao_fraude.fraude) AS flagged
    FROM pedidos
    WHERE id_cliente IS NOT NULL AND produto IS NOT NULL
        AND uf IS NOT NULL AND data_criacao IS NOT NULL
), links AS (
    SELECT DISTINCT a.id_cliente, b.id_cliente AS other
    FROM slotted a JOIN slotted b USING (slot)
    WHERE a.flagged AND b.flagged AND a.id_cliente <> b.id_cliente
), reach AS (
    SELECT id_cliente, id_cliente AS other FROM links
    UNION
    SELECT links.id_cliente, reach.other
    FROM links JOIN reach ON reach.id_cliente = links.other
    WHERE reach.other < links.id_cliente
)
SELECT id_cliente, min(other) AS ring_id, count(*) OVER (PARTITION BY min(other)) AS ring_size
FROM reach
GROUP BY id_cliente
