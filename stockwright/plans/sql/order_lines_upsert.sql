SELECT DISTINCT ON (order_item_id) * FROM order_lines ORDER BY order_item_id, loaded_at DESC
