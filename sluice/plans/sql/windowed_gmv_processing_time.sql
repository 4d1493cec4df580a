-- Count and GMV per 10-second arrival-time window and item.
WITH candidates AS (
    SELECT o.msg_offset, r.rate_id, r.op, r.rate, r.gdp, r.currency_time, r.country,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM order_stream o
    JOIN currency_rates r
      ON r.currency_name = o.currency AND r.currency_time <= o.ingest_time
),
live AS (SELECT * FROM candidates WHERE rn = 1 AND op <> 'd')
SELECT make_timestamp((epoch_us(o.ingest_time) // 10000000 + 1) * 10000000) AS window_end,
       o.item, count(*) AS order_cnt,
       CAST(sum(CAST(o.amount AS DECIMAL(18,3)) * 1000 * l.rate) AS DECIMAL(38,9)) AS gmv
FROM order_stream o
JOIN live l USING (msg_offset)
GROUP BY 1, 2
