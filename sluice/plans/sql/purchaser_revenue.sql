-- Revenue of live orders per purchaser: quantity times price over rate, both as valid
-- when the order was placed.
WITH env AS (
    SELECT msg_offset AS off, msg_value AS v,
           json_extract_string(msg_value, '$.op') AS op,
           TRY_CAST(json_extract_string(msg_value, '$.source.ts_ms') AS BIGINT) AS ts
    FROM order_changes
    WHERE msg_value IS NOT NULL AND json_valid(msg_value)
      AND json_type(msg_value) = 'OBJECT'
      AND json_extract_string(msg_value, '$.op') IN ('r', 'c', 'u', 'd')
),
events AS (
    SELECT TRY_CAST(json_extract_string(v, '$.before.order_number') AS BIGINT) AS order_number,
           ts, off, 0 AS step, false AS live,
           NULL::INTEGER AS order_date, NULL::BIGINT AS order_time, NULL::BIGINT AS purchaser,
           NULL::INTEGER AS quantity, NULL::BIGINT AS product_id
    FROM env WHERE op IN ('u', 'd')
    UNION ALL
    SELECT TRY_CAST(json_extract_string(v, '$.after.order_number') AS BIGINT),
           ts, off, 1, true,
           TRY_CAST(json_extract_string(v, '$.after.order_date') AS INTEGER),
           TRY_CAST(json_extract_string(v, '$.after.order_time') AS BIGINT),
           TRY_CAST(json_extract_string(v, '$.after.purchaser') AS BIGINT),
           TRY_CAST(json_extract_string(v, '$.after.quantity') AS INTEGER),
           TRY_CAST(json_extract_string(v, '$.after.product_id') AS BIGINT)
    FROM env WHERE op IN ('r', 'c', 'u')
),
final AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_number
                                     ORDER BY ts DESC, off DESC, step DESC) AS rn,
               bool_or(live) OVER (PARTITION BY order_number) AS written
        FROM events WHERE order_number IS NOT NULL)
    WHERE rn = 1
),
live_orders AS (SELECT * FROM final WHERE live),
products AS (
    SELECT l.order_number, p.op, p.price, p.currency,
           row_number() OVER (PARTITION BY l.order_number
                              ORDER BY p.update_time DESC, p.msg_offset DESC) AS rn
    FROM live_orders l JOIN product_changes p
      ON p.product_id = l.product_id AND epoch_us(p.update_time) <= l.order_time * 1000
),
priced AS (
    SELECT l.*, p.price, p.currency
    FROM live_orders l LEFT JOIN (SELECT * FROM products WHERE rn = 1 AND op <> 'd') p USING (order_number)
),
rates AS (
    SELECT p.order_number, r.op, r.rate,
           row_number() OVER (PARTITION BY p.order_number
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM priced p JOIN currency_rates r
      ON r.currency_name = p.currency AND epoch_us(r.currency_time) <= p.order_time * 1000
),
worth AS (
    SELECT p.purchaser, CAST(p.quantity * p.price AS DOUBLE) / nullif(CAST(r.rate AS DOUBLE), 0) AS w
    FROM priced p LEFT JOIN (SELECT * FROM rates WHERE rn = 1 AND op <> 'd') r USING (order_number)
)
SELECT purchaser, count(*) AS orders, count(*) - count(w) AS unpriced, sum(w) AS revenue
FROM worth GROUP BY purchaser
