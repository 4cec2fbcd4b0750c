SELECT *, valor_unitario::DOUBLE * quantidade AS valor_total
FROM pedidos
