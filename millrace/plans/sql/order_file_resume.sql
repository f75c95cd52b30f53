SELECT CASE WHEN placed_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' THEN 1 ELSE 2 END AS run_no,
       coalesce(order_id, '') AS order_id, coalesce(user_id, '') AS user_id,
       coalesce(total_price, 0) AS total_price, coalesce(len(order_items), 0)::INT AS item_count,
       coalesce(list_sum([item.quantity FOR item IN order_items]), 0)::BIGINT AS units
FROM web_orders
