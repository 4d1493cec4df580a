-- Changes that each message makes to the table of orders joined to the product live at
-- the write.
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
keyed AS (
    SELECT *, row_number() OVER (PARTITION BY order_number, off ORDER BY step DESC) AS nth
    FROM events WHERE order_number IS NOT NULL
),
versions AS (
    SELECT k.order_number, k.off, p.op, p.product_name, p.weight,
           row_number() OVER (PARTITION BY k.order_number, k.off
                              ORDER BY p.update_time DESC, p.msg_offset DESC) AS rn
    FROM keyed k JOIN product_changes p
      ON p.product_id = k.product_id AND epoch_us(p.update_time) <= k.ts * 1000
    WHERE k.nth = 1 AND k.live
),
states AS (
    SELECT k.order_number, k.off, k.ts,
           CASE WHEN v.op IS NOT NULL THEN
               {'quantity': k.quantity, 'product_id': k.product_id, 'product_name': v.product_name,
                'weight': v.weight, 'total': CAST(v.weight * k.quantity AS DECIMAL(21,3))} END AS r
    FROM keyed k
    LEFT JOIN (SELECT * FROM versions WHERE rn = 1 AND op <> 'd') v USING (order_number, off)
    WHERE k.nth = 1
),
steps AS (
    SELECT *, lag(r) OVER (PARTITION BY order_number ORDER BY ts, off) AS earlier FROM states
)
SELECT off AS msg_offset, order_number, CASE WHEN r IS NULL THEN 'delete' ELSE 'upsert' END AS op,
       r.quantity, r.product_id, r.product_name, r.weight, r.total AS total_weight
FROM steps WHERE r IS DISTINCT FROM earlier
