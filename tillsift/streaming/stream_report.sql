SELECT id_pedido, uf, forma_pagamento,
    valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido
FROM pedidos JOIN pagamentos USING (id_pedido)
WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
    AND NOT status AND NOT avaliacao_fraude.fraude
