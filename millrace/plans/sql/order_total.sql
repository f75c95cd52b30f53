SELECT order_seq, order_id,
       coalesce(total_price, 0) AS declared_total,
       coalesce(list_sum([item.price * item.quantity FOR item IN order_items]), 0) AS computed_total,
       abs(declared_total - computed_total) > 0.005 AS mismatch
FROM web_orders
