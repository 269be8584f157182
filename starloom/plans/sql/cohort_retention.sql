WITH cm AS (
    SELECT DISTINCT customer_key,
           date_trunc('month', strptime(order_date_key::VARCHAR, '%Y%m%d'))::DATE AS month
    FROM fact_online_sales
), cohorts AS (
    SELECT customer_key, min(month) AS cohort_month FROM cm GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT c.cohort_month,
       date_diff('month', c.cohort_month, cm.month)::INTEGER AS month_offset,
       count(*) AS active_customers, s.cohort_size,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM cm JOIN cohorts c USING (customer_key) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 4
