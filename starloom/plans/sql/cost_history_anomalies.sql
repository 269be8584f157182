WITH p AS (
    SELECT product_id, start_date AS next_start,
           lag(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS prev_start,
           lag(end_date) OVER (PARTITION BY product_id ORDER BY start_date) AS prev_end,
           row_number() OVER (PARTITION BY product_id ORDER BY start_date) AS rn
    FROM product_cost_history
), k AS (
    SELECT *, coalesce(prev_end, TIMESTAMP '9999-12-31') AS pe FROM p WHERE rn > 1
)
SELECT product_id,
       CASE WHEN next_start <= pe THEN 'overlap' ELSE 'gap' END AS kind,
       prev_start, prev_end, next_start,
       date_diff('day', pe::DATE, next_start::DATE)::INTEGER AS days
FROM k WHERE next_start <= pe OR next_start > pe + INTERVAL 1 DAY
