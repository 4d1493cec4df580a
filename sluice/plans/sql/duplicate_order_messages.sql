-- Order ids delivered more than once, with arrival spread and content agreement.
SELECT order_id, count(*) AS n_messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       (epoch_us(max(ingest_time)) - epoch_us(min(ingest_time))) // 1000 AS spread_ms,
       count(DISTINCT (item, currency, amount, order_time)) = 1 AS same_content
FROM order_stream
GROUP BY order_id
HAVING count(*) >= 2
