-- The transactions that the model of rejections scores, with their true results.
SELECT trans_id, card_num, trans_date, oper_result = 'REJECT' AS rejected
FROM fact_transactions
WHERE trans_date >= DATE '2024-03-18' AND oper_result IN ('SUCCESS', 'REJECT')
