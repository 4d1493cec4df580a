-- Items by the size of their whole GMV; orders priced at the rate live on arrival.
WITH candidates AS (
    SELECT o.msg_offset, o.item, o.amount, r.op, r.rate,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM order_stream o
    JOIN currency_rates r
      ON r.currency_name = o.currency AND r.currency_time <= o.ingest_time
),
items AS (
    SELECT item, count(*) AS messages, sum(CAST(amount AS DECIMAL(18,3)) * 1000 * rate) AS gmv
    FROM candidates
    WHERE rn = 1 AND op <> 'd' AND rate IS NOT NULL AND amount IS NOT NULL
    GROUP BY item
)
SELECT CASE WHEN gmv < 1 THEN 0 ELSE length(CAST(CAST(floor(gmv) AS HUGEINT) AS VARCHAR)) END AS band,
       count(*) AS items, CAST(sum(messages) AS BIGINT) AS messages, CAST(sum(gmv) AS DECIMAL(38,9)) AS gmv
FROM items
GROUP BY 1
