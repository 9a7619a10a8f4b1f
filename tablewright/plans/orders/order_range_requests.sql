SELECT request_id, count(order_id) AS n_orders, sum(total_amount)::DECIMAL(28, 2) AS total_amount,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM order_requests r LEFT JOIN {{ orders/current_orders }} o
  ON o.product_category = r.product_category AND order_date BETWEEN start_date AND end_date
WHERE r.product_category IS NOT NULL
GROUP BY request_id
