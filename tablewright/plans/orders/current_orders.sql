SELECT customer_id, order_id, order_date, total_amount, product_category, quantity, line_id
FROM {{ orders/valid_lines }}
QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id, order_id)
