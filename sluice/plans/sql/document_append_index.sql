-- One document per order message, id from its offset, fields parsed back.
SELECT CAST(msg_offset AS VARCHAR) AS _id, order_id, item, currency, amount,
       timezone('UTC', order_time) AS order_time
FROM order_stream
