SELECT count(*) AS n_payments
FROM pagamentos
WHERE NOT status AND NOT avaliacao_fraude.fraude
