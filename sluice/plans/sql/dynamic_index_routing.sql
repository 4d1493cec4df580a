-- Each line with its daily index name from ts_ms.
SELECT coalesce('tracking-' || strftime(make_timestamp(ts_ms * 1000), '%Y.%m.%d'),
                'tracking-unknown') AS index_name,
       page_id, event_id, recv_time, item_code, ts_ms
FROM tracking_log
