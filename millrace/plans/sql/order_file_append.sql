WITH places AS (
    SELECT *, unnest(CASE WHEN len(order_items) > 0 THEN range(1, len(order_items) + 1) ELSE [0] END) AS place
    FROM web_orders
)
SELECT coalesce(order_id, '') AS order_id, coalesce(user_id, '') AS user_id,
       coalesce(total_price, 0) AS total_price, place::INT AS item_no,
       CASE WHEN place > 0 THEN coalesce(order_items[place].product_id, '') END AS product_id,
       CASE WHEN place > 0 THEN coalesce(order_items[place].quantity, 0) END AS quantity,
       CASE WHEN place > 0 THEN coalesce(order_items[place].price, 0) END AS price
FROM places
