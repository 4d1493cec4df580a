-- Orders whose currency lookup fails, by raw currency value and reason.
WITH candidates AS (
    SELECT o.msg_offset, r.op,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM order_stream o
    JOIN currency_rates r
      ON r.currency_name = o.currency AND r.currency_time <= o.ingest_time
),
version AS (SELECT * FROM candidates WHERE rn = 1),
reasons AS (
    SELECT o.currency, o.ingest_time,
           CASE WHEN o.currency IS NULL THEN 'null_currency'
                WHEN v.op IS NULL THEN 'no_version'
                WHEN v.op = 'd' THEN 'deleted' END AS reason
    FROM order_stream o LEFT JOIN version v USING (msg_offset)
)
SELECT currency, reason, count(*) AS n_rows, timezone('UTC', min(ingest_time)) AS first_seen
FROM reasons WHERE reason IS NOT NULL
GROUP BY 1, 2
