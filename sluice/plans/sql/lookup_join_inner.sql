-- Orders with the currency version live on arrival; unpriced orders dropped.
WITH candidates AS (
    SELECT o.msg_offset, r.rate_id, r.op, r.rate, r.gdp, r.currency_time, r.country,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM order_stream o
    JOIN currency_rates r
      ON r.currency_name = o.currency AND r.currency_time <= o.ingest_time
),
live AS (SELECT * FROM candidates WHERE rn = 1 AND op <> 'd')
SELECT o.msg_offset, o.order_id, o.item, o.currency, o.amount,
       timezone('UTC', o.order_time) AS order_time, l.rate_id, l.rate,
       timezone('UTC', l.currency_time) AS currency_time
FROM order_stream o
JOIN live l USING (msg_offset)
