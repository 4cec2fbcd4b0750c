SELECT id_pedido, uf, forma_pagamento,
    valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido
FROM pedidos JOIN pagamentos USING (id_pedido)
ORDER BY uf NULLS FIRST, forma_pagamento NULLS FIRST, data_pedido NULLS FIRST,
    id_pedido, valor_total NULLS FIRST
