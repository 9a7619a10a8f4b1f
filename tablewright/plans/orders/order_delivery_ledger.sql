WITH months AS (
    SELECT date_trunc('month', received_at)::DATE AS delivery_month, count(*) AS n_lines
    FROM order_feed GROUP BY ALL
), valid AS (
    SELECT *, date_trunc('month', received_at)::DATE AS month FROM {{ orders/valid_lines }}
), stored AS (
    SELECT *,
           bool_or(month < delivery_month) OVER versions AS was_stored,
           bool_or(month = delivery_month) OVER versions AS was_sent,
           count(*) OVER versions AS n_valid,
           customer_id = 'C001' AS of_customer,
           product_category = 'Electronics' AND order_date BETWEEN '2024-05-27' AND '2024-06-29'
               AS in_range
    FROM months JOIN valid ON month <= delivery_month
    WINDOW versions AS (PARTITION BY delivery_month, customer_id, order_id)
    QUALIFY line_id = max(line_id) OVER versions
)
SELECT delivery_month, n_lines,
       count(*) FILTER (NOT was_stored) AS n_inserted,
       count(*) FILTER (was_stored AND month = delivery_month) AS n_replaced,
       count(*) FILTER (was_sent AND month < delivery_month) AS n_stale,
       (sum(n_lines) OVER (ORDER BY delivery_month) - coalesce(sum(n_valid), 0))::BIGINT
           AS n_rejected_so_far,
       count(line_id) AS n_orders,
       count(*) FILTER (of_customer) AS customer_orders,
       (sum(total_amount) FILTER (of_customer))::DECIMAL(28, 2) AS customer_amount,
       count(*) FILTER (in_range) AS range_orders,
       (sum(total_amount) FILTER (in_range))::DECIMAL(28, 2) AS range_amount
FROM months LEFT JOIN stored USING (delivery_month, n_lines)
GROUP BY delivery_month, n_lines
