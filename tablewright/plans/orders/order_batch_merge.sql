SELECT customer_id, order_id, order_date, total_amount, product_category, quantity, line_id,
       CASE WHEN received_at < TIMESTAMP '2024-08-01' THEN 'kept'
            WHEN min(received_at) OVER same_order < TIMESTAMP '2024-08-01' THEN 'replaced'
            ELSE 'inserted' END AS action
FROM {{ orders/valid_lines }}
WINDOW same_order AS (PARTITION BY customer_id, order_id)
QUALIFY line_id = max(line_id) OVER same_order
