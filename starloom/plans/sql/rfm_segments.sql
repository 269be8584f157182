WITH m AS (
    SELECT customer_key,
           date_diff('day', strptime(max(order_date_key)::VARCHAR, '%Y%m%d')::DATE,
                     (SELECT strptime(max(order_date_key)::VARCHAR, '%Y%m%d')::DATE + 1
                      FROM fact_online_sales))::INTEGER AS recency_days,
           count(DISTINCT order_key) AS frequency,
           coalesce(sum(quantity * transaction_price), 0)::DECIMAL(38, 2) AS monetary
    FROM fact_online_sales GROUP BY customer_key
), n AS (SELECT count(*) AS n FROM m)
SELECT customer_key, recency_days, frequency, monetary,
       (1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_key) - 1)
                  / (SELECT n FROM n)))::INTEGER AS r_score,
       (1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_key) - 1)
                  / (SELECT n FROM n)))::INTEGER AS f_score,
       (1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_key) - 1)
                  / (SELECT n FROM n)))::INTEGER AS m_score
FROM m
