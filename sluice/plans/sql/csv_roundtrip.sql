-- The CSV round trip returns exactly the tracking lines.
SELECT page_id, event_id, recv_time, item_code, ts_ms FROM tracking_log
