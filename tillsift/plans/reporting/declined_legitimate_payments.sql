SELECT id_pedido, forma_pagamento, valor_pagamento, status, data_processamento,
    avaliacao_fraude.fraude AS fraude, avaliacao_fraude.score AS score
FROM pagamentos
WHERE NOT status AND NOT avaliacao_fraude.fraude
