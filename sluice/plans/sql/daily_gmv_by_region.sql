-- Daily GMV and order count per country region, priced on arrival.
WITH candidates AS (
    SELECT o.msg_offset, r.rate_id, r.op, r.rate, r.gdp, r.currency_time, r.country,
           row_number() OVER (PARTITION BY o.msg_offset
                              ORDER BY r.currency_time DESC, r.rate_id DESC) AS rn
    FROM order_stream o
    JOIN currency_rates r
      ON r.currency_name = o.currency AND r.currency_time <= o.ingest_time
),
live AS (SELECT * FROM candidates WHERE rn = 1 AND op <> 'd'),
cells AS (
    SELECT rowkey, family, qualifier, arg_max(cell_value, cell_ts) AS v
    FROM country_cells GROUP BY rowkey, family, qualifier
),
country AS (
    SELECT rowkey,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'country_id') AS country_id_text,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'country_name') AS country_name,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'country_name_cn') AS country_name_cn,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'currency') AS country_currency,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'region_name') AS region_name
    FROM cells GROUP BY rowkey
)
SELECT CAST(timezone('UTC', o.order_time) AS DATE) AS day, c.region_name,
       count(*) AS order_cnt,
       CAST(sum(CAST(o.amount AS DECIMAL(18,3)) * 1000 * l.rate) AS DECIMAL(38,9)) AS gmv
FROM order_stream o
JOIN live l USING (msg_offset)
LEFT JOIN country c ON c.rowkey = l.country
WHERE o.order_time IS NOT NULL
GROUP BY 1, 2
