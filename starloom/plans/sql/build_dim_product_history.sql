WITH days AS (
    SELECT product_id, DATE '0001-01-01' AS d FROM product
    UNION SELECT product_id, start_date::DATE FROM product_cost_history
    UNION SELECT product_id, end_date::DATE + 1 FROM product_cost_history WHERE end_date IS NOT NULL
), costs AS (
    SELECT x.product_id, x.d, coalesce(
               (SELECT h.standard_cost FROM product_cost_history h
                WHERE h.product_id = x.product_id AND x.d >= h.start_date
                  AND (h.end_date IS NULL OR x.d <= h.end_date)
                ORDER BY h.start_date DESC, h.standard_cost DESC LIMIT 1), p.standard_cost) AS cost
    FROM days x JOIN product p USING (product_id)
), changes AS (
    SELECT * FROM (SELECT *, lag(cost) OVER (PARTITION BY product_id ORDER BY d) AS before FROM costs) c
    WHERE cost IS DISTINCT FROM before
)
SELECT product_key, (row_number() OVER w)::INTEGER AS version_number, d AS valid_from,
       coalesce((lead(d) OVER w) - 1, DATE '9999-12-31') AS valid_to,
       product_code, product_name, subcategory_name, category_name, cost AS product_cost
FROM changes JOIN dim_product ON product_key = product_id
WINDOW w AS (PARTITION BY product_id ORDER BY d)
