-- The relay returns exactly its input lines.
SELECT page_id, event_id, recv_time, item_code, ts_ms FROM tracking_log
