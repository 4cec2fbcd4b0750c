SELECT CASE WHEN status IS NULL OR avaliacao_fraude.fraude IS NULL THEN 'unknown'
        ELSE if(status, 'approved_', 'declined_')
            || if(avaliacao_fraude.fraude, 'fraud', 'legitimate') END AS outcome,
    id_pedido, uf, forma_pagamento,
    valor_unitario::DOUBLE * quantidade AS valor_total, data_criacao AS data_pedido
FROM pedidos JOIN pagamentos USING (id_pedido)
WHERE year(data_criacao AT TIME ZONE 'UTC') = 2025
