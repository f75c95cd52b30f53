WITH first_orders AS (
    SELECT * FROM web_orders
    WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_seq) = 1
),
spread AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', placed_at)) AS quarter_start, unnest(range(4)) AS back
    FROM first_orders
)
SELECT timezone('UTC', quarter_start - to_minutes(15 * back)) AS window_start,
       count(*) AS orders,
       sum(coalesce(total_price, 0)) AS revenue,
       max(coalesce(total_price, 0)) AS largest_total,
       count(*) FILTER (coalesce(user_id, '') = '') AS guest_orders
FROM spread
GROUP BY ALL
