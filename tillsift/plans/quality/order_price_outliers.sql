-- DuckDB's upper() does not turn ß into SS, as Unicode does.
WITH priced AS (
    SELECT id_pedido, upper(replace(trim(produto, ' '), 'ß', 'SS')) AS product_key, valor_unitario
    FROM pedidos
    WHERE product_key <> '' AND isfinite(valor_unitario) AND valor_unitario > 0
), medians AS (
    SELECT product_key, list_sort(list(valor_unitario))[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product_key
)
SELECT id_pedido, product_key, valor_unitario, median_price
FROM priced JOIN medians USING (product_key)
WHERE valor_unitario::DOUBLE >= 5 * median_price::DOUBLE
    OR 5 * valor_unitario::DOUBLE <= median_price::DOUBLE
