-- Ten items with the highest GMV per UTC day, orders priced on arrival.
WITH candidates AS (
    SELECT o.msg_offset, r.rate_id, r.op, r.rate, r.gdp, r.currency_time, r.country,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM order_stream o
    JOIN currency_rates r
      ON r.currency_name = o.currency AND r.currency_time <= o.ingest_time
),
live AS (SELECT * FROM candidates WHERE rn = 1 AND op <> 'd'),
daily AS (
    SELECT CAST(timezone('UTC', o.order_time) AS DATE) AS day, o.item,
           CAST(sum(CAST(o.amount AS DECIMAL(18,3)) * 1000 * l.rate) AS DECIMAL(38,9)) AS gmv
    FROM order_stream o
    JOIN live l USING (msg_offset)
    WHERE o.order_time IS NOT NULL AND o.item IS NOT NULL AND o.amount IS NOT NULL
      AND l.rate IS NOT NULL
    GROUP BY 1, 2
)
SELECT day, CAST(rnk AS INTEGER) AS rank, item, gmv
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY gmv DESC, item) AS rnk FROM daily)
WHERE rnk <= 10
