SELECT discount_pctg, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
       coalesce(sum(quantity * transaction_price), 0)::DECIMAL(38, 2) AS revenue,
       coalesce(sum(quantity * discount_amount), 0)::DECIMAL(38, 2) AS discount_given,
       avg(transaction_price::DOUBLE) AS avg_transaction_price
FROM fact_online_sales GROUP BY discount_pctg
