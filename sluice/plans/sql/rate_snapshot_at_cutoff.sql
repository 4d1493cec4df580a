-- Per code, all rows at the latest currency_time not after 2026-03-10 10:58:00 UTC.
SELECT r.rate_id, r.op, r.currency_id, r.currency_name, r.country, r.rate, r.gdp,
       timezone('UTC', r.currency_time) AS currency_time
FROM currency_rates r
WHERE r.currency_time = (
    SELECT max(x.currency_time) FROM currency_rates x
    WHERE x.currency_name = r.currency_name
      AND x.currency_time <= TIMESTAMPTZ '2026-03-10 10:58:00+00')
