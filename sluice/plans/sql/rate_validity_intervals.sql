-- Non-delete currency rows with the time of the next row of the same code;
-- empty intervals (next row at the same instant) left out.
SELECT rate_id, currency_name, rate, timezone('UTC', currency_time) AS valid_from,
       timezone('UTC', valid_to) AS valid_to
FROM (SELECT *, lead(currency_time) OVER (PARTITION BY currency_name
                                          ORDER BY currency_time, rate_id) AS valid_to
      FROM currency_rates)
WHERE op <> 'd' AND (valid_to IS NULL OR valid_to > currency_time)
