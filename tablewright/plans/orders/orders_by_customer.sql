SELECT * EXCLUDE line_id, row_number() OVER (ORDER BY order_id) AS pos
FROM {{ orders/current_orders }}
WHERE customer_id = 'C001'
