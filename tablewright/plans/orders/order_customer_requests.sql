SELECT request_id, count(order_id) AS n_orders, sum(total_amount)::DECIMAL(28, 2) AS total_amount,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM order_requests r LEFT JOIN {{ orders/current_orders }} o USING (customer_id)
WHERE r.customer_id IS NOT NULL
GROUP BY request_id
