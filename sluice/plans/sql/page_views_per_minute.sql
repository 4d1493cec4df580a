-- Views per item per minute of ts_ms (seconds since 1970, milliseconds dropped).
SELECT item_code,
       strftime(make_timestamp((ts_ms // 60000) * 60000000), '%Y-%m-%d %H:%M') AS dt,
       strftime(make_timestamp((ts_ms // 60000 + 1) * 60000000), '%Y-%m-%d %H:%M') AS dd,
       count(*) AS pv
FROM tracking_log
WHERE ts_ms IS NOT NULL
GROUP BY 1, 2, 3
