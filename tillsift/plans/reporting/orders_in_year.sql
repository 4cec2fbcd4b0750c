SELECT *
FROM pedidos
WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
