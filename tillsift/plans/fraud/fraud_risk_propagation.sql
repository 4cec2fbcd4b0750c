WITH RECURSIVE slotted AS (
    SELECT id_cliente,
        dense_rank() OVER (
            ORDER BY produto, uf, date_trunc('hour', data_criacao AT TIME ZONE 'UTC')) AS slot,
        id_pedido IN (SELECT id_pedido FROM pagamentos WHERE avaliacao_fraude.fraude) AS flagged
    FROM pedidos
    WHERE id_cliente IS NOT NULL AND produto IS NOT NULL
        AND uf IS NOT NULL AND data_criacao IS NOT NULL
), members AS (
    SELECT DISTINCT id_cliente, slot FROM slotted
), customers AS (
    SELECT id_cliente, count(*) FILTER (flagged) > 0 AS flagged, count(DISTINCT slot) AS n_slots
    FROM slotted
    GROUP BY id_cliente
), risks AS (
    SELECT id_cliente, 0 AS step, flagged::DOUBLE AS risk FROM customers
    UNION ALL
    SELECT id_cliente, step + 1, flagged::DOUBLE / 2 + avg(slot_mean) / 2
    FROM (
        SELECT id_cliente, step, avg(risk) OVER (PARTITION BY slot) AS slot_mean
        FROM risks JOIN members USING (id_cliente)
        WHERE step < 10
    ) JOIN customers USING (id_cliente)
    GROUP BY id_cliente, step, flagged
)
SELECT id_cliente, flagged, n_slots, risk
FROM customers JOIN risks USING (id_cliente)
WHERE step = 10
