WITH days AS (
    SELECT DATE '2025-01-01' + range::INTEGER AS as_of_date FROM range(365)
), paid AS (
    SELECT id_pedido, min((data_processamento AT TIME ZONE 'UTC')::DATE) AS paid_on
    FROM pagamentos
    WHERE status
    GROUP BY id_pedido
), spans AS (
    SELECT uf, TRY_CAST(round(valor_unitario::DOUBLE * quantidade * 100) AS BIGINT) AS cents,
        (data_criacao AT TIME ZONE 'UTC')::DATE AS created_on,
        coalesce(paid_on, DATE '9999-12-31') AS paid_on
    FROM pedidos LEFT JOIN paid USING (id_pedido)
)
SELECT as_of_date, uf, count(*) AS n_open, coalesce(sum(cents), 0)::BIGINT AS open_cents
FROM days JOIN spans ON created_on <= as_of_date AND as_of_date < paid_on
GROUP BY ALL
