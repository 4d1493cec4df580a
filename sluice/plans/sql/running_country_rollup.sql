-- Per row key of (order time + 1 s, item, country name): the latest parts.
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
),
keyed AS (
    SELECT strftime(timezone('UTC', o.order_time) + INTERVAL 1 SECOND,
                    '%Y-%m-%d %H:%M:%S.%g') AS ts,
           o.item, c.country_name
    FROM order_stream o
    LEFT JOIN live l USING (msg_offset)
    LEFT JOIN country c ON c.rowkey = l.country
)
SELECT ts || '_' || item || '_' || country_name AS rowkey,
       max(ts) AS ts, max(item) AS item, max(country_name) AS country_name
FROM keyed
WHERE ts || '_' || item || '_' || country_name IS NOT NULL
GROUP BY 1
