-- Windowed GMV without orders whose window had closed: an earlier message has an event
-- time at or past the window's end.
WITH marked AS (
    SELECT *, max(epoch_us(order_time)) OVER (ORDER BY ingest_time, msg_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM order_stream
),
in_time AS (
    SELECT * FROM marked
    WHERE seen IS NULL OR (epoch_us(order_time) // 10000000 + 1) * 10000000 > seen
),
candidates AS (
    SELECT o.msg_offset, r.op, r.rate, r.gdp, r.currency_time,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM in_time o
    JOIN currency_rates r
      ON r.currency_name = o.currency AND r.currency_time <= o.ingest_time
),
live AS (SELECT * FROM candidates WHERE rn = 1 AND op <> 'd')
SELECT strftime(make_timestamp((epoch_us(o.order_time) // 10000000 + 1) * 10000000),
                '%Y-%m-%d %H:%M:%S.%g') AS log_ts,
       o.item,
       count(*) AS order_cnt,
       timezone('UTC', l.currency_time) AS currency_time,
       l.rate,
       CAST(sum(CAST(o.amount AS DECIMAL(18,3)) * 1000) * l.rate AS DECIMAL(38,18)) AS gmv,
       l.gdp
FROM in_time o
JOIN live l USING (msg_offset)
WHERE o.order_time IS NOT NULL
GROUP BY 1, 2, 4, 5, 7
