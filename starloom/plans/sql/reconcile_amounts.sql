WITH freight AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           sum(coalesce(freight, 0))::DECIMAL(38, 4) AS source_freight
    FROM online_headers GROUP BY 1
), source_lines AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, sum(line_total) AS amount
    FROM online_lines GROUP BY 1
), loaded AS (
    SELECT date_trunc('month', strptime(order_date_key::VARCHAR, '%Y%m%d'))::DATE AS order_month,
           sum(CASE WHEN quarantined THEN line_total END) AS quarantined,
           sum(CASE WHEN NOT quarantined THEN quantity * transaction_price END) AS revenue,
           sum(CASE WHEN NOT quarantined THEN delivery_cost END) AS delivery
    FROM fact_checked GROUP BY 1
), m AS (
    SELECT order_month, coalesce(s.amount, 0)::DECIMAL(38, 6) AS source_amount,
           coalesce(l.quarantined, 0)::DECIMAL(38, 6) AS quarantined_amount,
           coalesce(l.revenue, 0)::DECIMAL(38, 2) AS fact_revenue, f.source_freight,
           coalesce(l.delivery, 0)::DECIMAL(38, 2) AS fact_delivery_cost
    FROM freight f LEFT JOIN source_lines s USING (order_month) LEFT JOIN loaded l USING (order_month)
)
SELECT order_month, source_amount, quarantined_amount, fact_revenue,
       fact_revenue::DECIMAL(30, 6) - source_amount::DECIMAL(30, 6)
           + quarantined_amount::DECIMAL(30, 6) AS amount_difference,
       source_freight, fact_delivery_cost,
       fact_delivery_cost::DECIMAL(30, 4) - source_freight::DECIMAL(30, 4) AS delivery_difference
FROM m
