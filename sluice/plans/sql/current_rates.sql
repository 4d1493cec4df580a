-- Newest row per currency code by (currency_time, rate_id), unless a delete.
SELECT currency_name, rate_id, currency_id, country, rate, gdp,
       timezone('UTC', currency_time) AS currency_time
FROM (SELECT *, row_number() OVER (PARTITION BY currency_name
                                   ORDER BY currency_time DESC, rate_id DESC) AS rn
      FROM currency_rates)
WHERE rn = 1 AND op <> 'd'
