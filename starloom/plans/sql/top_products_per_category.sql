WITH r AS (
    SELECT f.product_key, p.product_name, p.category_name,
           coalesce(sum(f.quantity * f.transaction_price), 0)::DECIMAL(38, 2) AS revenue
    FROM fact_online_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
    GROUP BY 1, 2, 3
), k AS (
    SELECT *, row_number() OVER (PARTITION BY category_name
                                 ORDER BY revenue DESC, product_key)::INTEGER AS rank
    FROM r
)
SELECT category_name, rank, product_key, product_name, revenue FROM k WHERE rank <= 5
