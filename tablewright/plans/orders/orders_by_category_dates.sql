SELECT * EXCLUDE line_id, row_number() OVER (ORDER BY order_date, customer_id, order_id) AS pos
FROM {{ orders/current_orders }}
WHERE product_category = 'Electronics' AND order_date BETWEEN '2024-05-27' AND '2024-06-29'
