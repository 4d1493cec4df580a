-- Final per-item running totals over all orders priced on arrival: the
-- kilogram total is multiplied by the highest rate in the group.
WITH candidates AS (
    SELECT o.msg_offset, r.rate_id, r.op, r.rate, r.gdp, r.currency_time, r.country,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM order_stream o
    JOIN currency_rates r
      ON r.currency_name = o.currency AND r.currency_time <= o.ingest_time
),
live AS (SELECT * FROM candidates WHERE rn = 1 AND op <> 'd')
SELECT strftime(max(timezone('UTC', o.order_time)) + INTERVAL 1 SECOND,
                '%Y-%m-%d %H:%M:%S.%g') AS log_ts,
       o.item,
       count(*) AS order_cnt,
       timezone('UTC', max(l.currency_time)) AS currency_time,
       sum(o.amount * 1000) * CAST(max(l.rate) AS DOUBLE) AS gmv,
       max(l.gdp) AS gdp
FROM order_stream o
JOIN live l USING (msg_offset)
GROUP BY o.item
