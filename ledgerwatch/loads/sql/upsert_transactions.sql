WITH winners AS (
    SELECT * EXCLUDE (file_name, file_dt, line_no)
    FROM ${valid_lines}
    WHERE trans_id IS NOT NULL
    QUALIFY row_number()
            OVER (PARTITION BY trans_id ORDER BY file_dt DESC, file_name DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS action FROM fact_transactions ANTI JOIN winners USING (trans_id)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN fact_transactions USING (trans_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN fact_transactions USING (trans_id)
