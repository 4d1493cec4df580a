-- Messages behind the event-time watermark (greatest earlier order_time - 5 s).
WITH marked AS (
    SELECT msg_offset, order_id, order_time,
           max(order_time) OVER (ORDER BY ingest_time, msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS watermark
    FROM order_stream
)
SELECT msg_offset, order_id, timezone('UTC', order_time) AS order_time,
       timezone('UTC', watermark) AS watermark,
       (epoch_us(watermark) - epoch_us(order_time)) // 1000 AS lag_ms
FROM marked
WHERE order_time IS NOT NULL AND order_time < watermark
