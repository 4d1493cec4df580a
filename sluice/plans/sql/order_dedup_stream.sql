-- First message (smallest offset) of each order id.
SELECT order_id, msg_offset, msg_partition, timezone('UTC', ingest_time) AS ingest_time,
       item, currency, amount, timezone('UTC', order_time) AS order_time
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY msg_offset) AS rn
      FROM order_stream)
WHERE rn = 1
