WITH first_orders AS (
    SELECT * FROM web_orders
    WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_seq) = 1
),
claims AS (
    SELECT order_seq, item.product_id AS product_id, sum(item.quantity) AS units
    FROM (SELECT order_seq, unnest(order_items) AS item FROM first_orders)
    WHERE item.product_id <> '' AND item.quantity > 0
    GROUP BY ALL
),
members AS (
    SELECT order_seq, product_id, count(*) OVER (PARTITION BY product_id) AS support FROM claims
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.support AS baskets_a, b.support AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_seq) FROM claims) / (a.support * b.support) AS lift
FROM members a JOIN members b ON a.order_seq = b.order_seq AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3
