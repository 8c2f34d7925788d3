SELECT file_dt, (file_dt - trans_date::DATE)::INTEGER AS days_late,
       count(*) AS transactions,
       coalesce(sum(amt), 0)::DECIMAL(20, 2) AS amount,
       count(*) FILTER (behind) AS behind_mark,
       count(*) FILTER (behind AND NOT loaded) AS would_be_lost
FROM (SELECT *, line.trans_date <= (SELECT max(trans_date) FROM fact_transactions) AS behind,
             EXISTS (FROM fact_transactions WHERE trans_id = line.trans_id) AS loaded
      FROM ${valid_lines} AS line)
WHERE trans_date IS NOT NULL
GROUP BY file_dt, days_late
