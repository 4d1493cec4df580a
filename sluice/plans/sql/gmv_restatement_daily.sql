-- Daily GMV per currency of all messages at the rate live on arrival, and of each
-- order's first message at the rate valid at order time.
WITH timed AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY msg_offset) AS nth
    FROM order_stream WHERE order_time IS NOT NULL
),
asked AS (
    SELECT msg_offset, 'streamed' AS kind, order_time, currency, amount, ingest_time AS at FROM timed
    UNION ALL
    SELECT msg_offset, 'restated', order_time, currency, amount, order_time FROM timed WHERE nth = 1
),
versions AS (
    SELECT a.*, r.op, r.rate, row_number() OVER (PARTITION BY a.kind, a.msg_offset
                                                 ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM asked a JOIN currency_rates r ON r.currency_name = a.currency AND r.currency_time <= a.at
),
sums AS (
    SELECT CAST(timezone('UTC', order_time) AS DATE) AS day, currency,
           sum(CAST(CAST(amount AS DECIMAL(18,3)) * 1000 AS DECIMAL(18,0)) * rate)
               FILTER (WHERE kind = 'streamed') AS streamed,
           sum(CAST(CAST(amount AS DECIMAL(18,3)) * 1000 AS DECIMAL(18,0)) * rate)
               FILTER (WHERE kind = 'restated') AS restated
    FROM versions WHERE rn = 1 AND op <> 'd' GROUP BY 1, 2
)
SELECT day, currency, CAST(streamed AS DECIMAL(38,9)) AS streamed_gmv,
       CAST(restated AS DECIMAL(38,9)) AS restated_gmv,
       CAST(coalesce(restated, 0) - coalesce(streamed, 0) AS DECIMAL(38,9)) AS difference
FROM sums WHERE streamed IS NOT NULL OR restated IS NOT NULL
