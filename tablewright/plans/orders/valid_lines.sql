SELECT * FROM order_feed
WHERE customer_id != '' AND order_id != '' AND order_date != '' AND product_category != ''
  AND quantity IS NOT NULL
