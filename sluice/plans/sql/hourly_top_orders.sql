-- Per hour label, the ten largest five-minute order sums; equal rows collapse.
WITH sums AS (
    SELECT order_id,
           make_timestamp((epoch_us(order_time) // 300000000) * 300000000) AS w_start,
           CAST(sum(CAST(amount AS DECIMAL(18,3))) AS DECIMAL(28,3)) AS rss
    FROM order_stream WHERE order_time IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, strftime(w_start, '%Y-%m-%d %H:00') AS start_time,
           row_number() OVER (PARTITION BY strftime(w_start, '%Y-%m-%d %H:00')
                              ORDER BY rss DESC NULLS LAST, order_id, w_start) AS rnk
    FROM sums
)
SELECT DISTINCT order_id, rss, start_time FROM ranked WHERE rnk <= 10
