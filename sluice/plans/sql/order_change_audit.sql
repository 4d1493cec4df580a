-- Per order number: messages touching it, first and last source time, live at end.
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
touched AS (
    SELECT DISTINCT off, ts, k AS order_number FROM (
        SELECT off, ts, TRY_CAST(json_extract_string(v, '$.before.order_number') AS BIGINT) AS k FROM env
        UNION ALL
        SELECT off, ts, TRY_CAST(json_extract_string(v, '$.after.order_number') AS BIGINT) FROM env)
    WHERE k IS NOT NULL
)
SELECT t.order_number, count(*) AS n_messages, min(t.ts) AS first_ts_ms, max(t.ts) AS last_ts_ms,
       coalesce(bool_or(f.live), false) AS live
FROM touched t LEFT JOIN final f USING (order_number)
GROUP BY t.order_number
