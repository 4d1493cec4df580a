-- Orders with an event time, priced at the currency version live on arrival
-- (greatest currency_time, rate_id at or before ingest_time; deletes and
-- misses dropped), per 10-second window, item and version: count and GMV.
WITH candidates AS (
    SELECT o.msg_offset, r.op, r.rate, r.gdp, r.currency_time,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM order_stream o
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
FROM order_stream o
JOIN live l USING (msg_offset)
WHERE o.order_time IS NOT NULL
GROUP BY 1, 2, 4, 5, 7
