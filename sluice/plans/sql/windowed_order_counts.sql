-- Count and total kilograms (truncated) per item per 10-second event-time window.
SELECT make_timestamp((epoch_us(order_time) // 10000000 + 1) * 10000000) AS window_end,
       item,
       count(*) AS order_cnt,
       CAST(trunc(sum(CAST(amount AS DECIMAL(18,3)) * 1000)) AS BIGINT) AS total_quality
FROM order_stream
WHERE order_time IS NOT NULL
GROUP BY 1, 2
