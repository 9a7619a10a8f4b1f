SELECT * EXCLUDE (line_id, received_at) FROM order_feed WHERE received_at >= TIMESTAMP '2024-08-01'
EXCEPT
SELECT * EXCLUDE (line_id, received_at) FROM order_feed WHERE received_at < TIMESTAMP '2024-08-01'
