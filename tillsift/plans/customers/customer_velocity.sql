WITH moments AS (
    SELECT DISTINCT id_cliente, data_criacao AS t
    FROM pedidos
    WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL
), flagged AS (
    SELECT id_cliente, id_pedido, data_criacao, data_processamento
    FROM pedidos JOIN pagamentos USING (id_pedido)
    WHERE avaliacao_fraude.fraude
)
SELECT id_cliente, t AS data_criacao,
    (SELECT count(*) FROM pedidos o WHERE o.id_cliente = m.id_cliente
        AND o.data_criacao < t AND o.data_criacao >= t - INTERVAL 24 HOUR) AS n_orders_24h,
    (SELECT count(*) FROM pedidos o WHERE o.id_cliente = m.id_cliente
        AND o.data_criacao < t AND o.data_criacao >= t - INTERVAL 720 HOUR) AS n_orders_30d,
    (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY id_cliente ORDER BY t))) / 1e6
        AS seconds_since_previous,
    (SELECT count(DISTINCT id_pedido) FROM flagged f WHERE f.id_cliente = m.id_cliente
        AND f.data_criacao < t AND f.data_processamento < t) AS n_flagged_before
FROM moments m
