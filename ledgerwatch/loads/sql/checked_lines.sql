-- Every line after a header, with its fields and the reason, if any, why it cannot be loaded.
SELECT *,
       CASE
           WHEN len(field) <> 7 THEN 'field count'
           WHEN field[2] <> '' AND NOT coalesce(
                    regexp_full_match(field[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    AND field[2] >= '0001'
                    AND CAST(TRY_CAST(field[2] AS TIMESTAMP) AS VARCHAR) = field[2], false)
               THEN 'time'
           WHEN NOT regexp_full_match(field[3], '(-?\d{1,8}(,\d\d?)?)?') THEN 'amount'
       END AS reason
FROM (SELECT *, string_split(line_text, ';') AS field FROM transaction_lines WHERE line_no <> 1)
