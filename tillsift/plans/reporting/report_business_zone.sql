SELECT id_pedido, uf, forma_pagamento,
    valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido,
    (data_criacao AT TIME ZONE 'America/Sao_Paulo')::DATE AS local_date
FROM pedidos JOIN pagamentos USING (id_pedido)
WHERE year(data_criacao AT TIME ZONE 'America/Sao_Paulo') = 2025
    AND NOT status AND NOT avaliacao_fraude.fraude
