-- Running per-item GMV (kilogram total times highest rate so far) over orders
-- priced on arrival, taken in hourly arrival steps: +I for an item's first
-- result, then -U (previous) and +U (new) after every step that changed it.
WITH candidates AS (
    SELECT o.msg_offset, r.op, r.rate,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM order_stream o
    JOIN currency_rates r
      ON r.currency_name = o.currency AND r.currency_time <= o.ingest_time
),
live AS (SELECT * FROM candidates WHERE rn = 1 AND op <> 'd'),
steps AS (
    SELECT o.item, epoch_us(o.ingest_time) // 3600000000 AS step, count(*) AS n,
           sum(o.amount * 1000) AS kg, max(l.rate) AS rate
    FROM order_stream o JOIN live l USING (msg_offset)
    GROUP BY 1, 2
),
running AS (
    SELECT item, step,
           sum(n) OVER upto AS order_cnt,
           sum(kg) OVER upto * CAST(max(rate) OVER upto AS DOUBLE) AS gmv
    FROM steps
    WINDOW upto AS (PARTITION BY item ORDER BY step
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY step) AS k,
           lag(order_cnt) OVER (PARTITION BY item ORDER BY step) AS prev_cnt,
           lag(gmv) OVER (PARTITION BY item ORDER BY step) AS prev_gmv
    FROM running
)
SELECT item, make_timestamp((step + 1) * 3600000000) AS step_end, '-U' AS op,
       prev_cnt AS order_cnt, prev_gmv AS gmv
FROM marked WHERE k > 1
UNION ALL
SELECT item, make_timestamp((step + 1) * 3600000000), CASE WHEN k = 1 THEN '+I' ELSE '+U' END,
       order_cnt, gmv
FROM marked
