-- Day folder per raw order message: yyyyMMdd of order_time, 00000000 if null.
SELECT msg_offset, coalesce(strftime(timezone('UTC', order_time), '%Y%m%d'), '00000000') AS dt
FROM order_stream
