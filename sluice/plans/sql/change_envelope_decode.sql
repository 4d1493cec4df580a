-- Decodable envelopes as changelog rows: r/c -> +I (after), u -> -U (before)
-- and +U (after), d -> -D (before).
WITH env AS (
    SELECT msg_offset AS off, msg_value AS v,
           json_extract_string(msg_value, '$.op') AS op,
           TRY_CAST(json_extract_string(msg_value, '$.source.ts_ms') AS BIGINT) AS ts
    FROM order_changes
    WHERE msg_value IS NOT NULL AND json_valid(msg_value)
      AND json_type(msg_value) = 'OBJECT'
      AND json_extract_string(msg_value, '$.op') IN ('r', 'c', 'u', 'd')
),
marked AS (
    SELECT off, ts, '+I' AS op, '$.after' AS path FROM env WHERE op IN ('r', 'c')
    UNION ALL SELECT off, ts, '-U', '$.before' FROM env WHERE op = 'u'
    UNION ALL SELECT off, ts, '+U', '$.after' FROM env WHERE op = 'u'
    UNION ALL SELECT off, ts, '-D', '$.before' FROM env WHERE op = 'd'
)
SELECT m.off AS msg_offset, m.op,
       TRY_CAST(json_extract_string(e.v, m.path || '.order_number') AS BIGINT) AS order_number,
       TRY_CAST(json_extract_string(e.v, m.path || '.order_date') AS INTEGER) AS order_date,
       TRY_CAST(json_extract_string(e.v, m.path || '.order_time') AS BIGINT) AS order_time,
       TRY_CAST(json_extract_string(e.v, m.path || '.purchaser') AS BIGINT) AS purchaser,
       TRY_CAST(json_extract_string(e.v, m.path || '.quantity') AS INTEGER) AS quantity,
       TRY_CAST(json_extract_string(e.v, m.path || '.product_id') AS BIGINT) AS product_id,
       m.ts AS source_ts_ms
FROM marked m JOIN env e USING (off)
