-- Two left lookups (currency version on arrival, then its country's newest
-- cells), per 10-second window: count and GMV with country names.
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
placed AS (
    SELECT strftime(make_timestamp((epoch_us(o.order_time) // 10000000 + 1) * 10000000),
                    '%Y-%m-%d %H:%M:%S.%g') AS log_ts,
           o.item, o.amount, l.currency_time, l.rate,
           c.country_name, c.country_name_cn, c.region_name, c.country_currency AS currency
    FROM order_stream o
    LEFT JOIN live l USING (msg_offset)
    LEFT JOIN country c ON c.rowkey = l.country
    WHERE o.order_time IS NOT NULL
)
SELECT log_ts || '_' || item AS rowkey, log_ts, item, country_name, country_name_cn,
       region_name, currency, count(*) AS order_cnt,
       timezone('UTC', currency_time) AS currency_time, rate,
       sum(amount * 1000) * CAST(rate AS DOUBLE) AS gmv
FROM placed
GROUP BY log_ts, item, country_name, country_name_cn, region_name, currency, currency_time, rate
