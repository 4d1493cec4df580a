-- Requests, errors and unknown outcomes per UTC hour and city.
SELECT make_timestamp((epoch_us(dt) // 3600000000) * 3600000000) AS hour,
       extra_info['cityCode'] AS city_code,
       count(*) AS requests,
       count(*) FILTER (WHERE ret_code IS NOT NULL AND ret_code <> '0') AS errors,
       count(*) FILTER (WHERE ret_code IS NULL) AS unknown,
       CAST(count(*) FILTER (WHERE ret_code IS NOT NULL AND ret_code <> '0') AS DOUBLE)
           / count(*) AS error_rate
FROM service_log
GROUP BY 1, 2
