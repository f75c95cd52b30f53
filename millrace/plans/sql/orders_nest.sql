WITH lines AS (
    SELECT l_orderkey, l_linenumber, l_partkey,
           coalesce(try_cast(trunc(l_quantity) AS BIGINT), 0) AS quantity,
           CASE WHEN isfinite(p_retailprice) THEN p_retailprice ELSE 0 END AS price
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey
)
SELECT printf('%04d', o_orderkey) AS order_id,
       (count(l_orderkey) OVER (
           PARTITION BY o_orderkey
           ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, quantity
           ROWS UNBOUNDED PRECEDING
       ))::INT AS item_no,
       coalesce(printf('%05d', o_custkey), '') AS user_id,
       coalesce(sum(price * quantity) OVER (PARTITION BY o_orderkey), 0) AS total_price,
       CASE WHEN l_orderkey IS NOT NULL THEN coalesce(printf('%03d', l_partkey), '') END AS product_id,
       quantity, price
FROM orders LEFT JOIN lines ON l_orderkey = o_orderkey
