-- Live orders with purchaser and the product version live when the order's
-- last change was applied (inner joins; a deleted product drops the order).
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
versions AS (
    SELECT l.order_number, p.op, p.product_name, p.weight,
           row_number() OVER (PARTITION BY l.order_number
                              ORDER BY p.update_time DESC, p.msg_offset DESC) AS rn
    FROM live_orders l
    JOIN product_changes p
      ON p.product_id = l.product_id AND epoch_us(p.update_time) <= l.ts * 1000
)
SELECT l.order_number, DATE '1970-01-01' + l.order_date AS order_date,
       b.first_name || ' ' || b.last_name AS purchaser_name, b.email, l.quantity,
       v.product_name, v.weight, CAST(v.weight * l.quantity AS DECIMAL(21,3)) AS total_weight
FROM live_orders l
JOIN versions v ON v.order_number = l.order_number AND v.rn = 1 AND v.op <> 'd'
JOIN purchasers b ON b.id = l.purchaser
