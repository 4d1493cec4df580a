-- Daily open/high/low/close rate per currency over non-delete versions; open
-- and close are the first and last version of the day by (currency_time, rate_id).
WITH v AS (
    SELECT currency_name, CAST(timezone('UTC', currency_time) AS DATE) AS day, rate,
           row_number() OVER (PARTITION BY currency_name, CAST(timezone('UTC', currency_time) AS DATE)
                              ORDER BY currency_time, rate_id) AS first_rn,
           row_number() OVER (PARTITION BY currency_name, CAST(timezone('UTC', currency_time) AS DATE)
                              ORDER BY currency_time DESC, rate_id DESC) AS last_rn
    FROM currency_rates WHERE op <> 'd'
)
SELECT currency_name, day, count(*) AS versions,
       max(rate) FILTER (WHERE first_rn = 1) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate,
       max(rate) FILTER (WHERE last_rn = 1) AS close_rate
FROM v GROUP BY currency_name, day
