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
),
checked AS (
    SELECT order_id, order_seq, user_id, count(*) FILTER (claimed_units > stock_units) = 0 AS confirmed
    FROM first_orders LEFT JOIN ledger USING (order_seq)
    GROUP BY ALL
),
taken AS (
    SELECT product_id, sum(units) AS units FROM claims JOIN checked USING (order_seq) WHERE confirmed GROUP BY ALL
)
SELECT 'order' AS kind, order_id AS entity_id,
       CASE WHEN confirmed THEN 'confirmed' ELSE 'backordered' END AS status,
       CASE WHEN confirmed AND user_id <> '' THEN 1 ELSE 0 END::BIGINT AS amount
FROM checked
UNION ALL
SELECT 'product', product_id, NULL, (opening - coalesce(units, 0))::BIGINT
FROM stock LEFT JOIN taken USING (product_id)
