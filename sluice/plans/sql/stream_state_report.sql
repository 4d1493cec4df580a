-- Per topic partition: greatest offset, messages, and order ids first seen there.
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY msg_offset) AS nth FROM order_stream
)
SELECT msg_partition, max(msg_offset) AS last_offset, count(*) AS messages,
       count(*) FILTER (WHERE nth = 1) AS order_ids
FROM marked GROUP BY msg_partition
