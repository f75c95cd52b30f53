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
stock AS (
    SELECT product_id, coalesce(sum(units), 0) AS opening FROM stock_lots WHERE product_id <> '' GROUP BY ALL
),
ledger AS (
    SELECT *,
           coalesce(opening, 0)::BIGINT AS stock_units,
           (sum(units) OVER (PARTITION BY product_id ORDER BY order_seq))::BIGINT AS claimed_units
    FROM claims LEFT JOIN stock USING (product_id)
)
SELECT order_id, order_seq,
       (count(*) FILTER (claimed_units > stock_units))::INT AS short_products,
       CASE WHEN short_products = 0 THEN 'confirmed' ELSE 'backordered' END AS status
FROM first_orders LEFT JOIN ledger USING (order_seq)
GROUP BY order_id, order_seq
