-- Distinct tracking lines over all five columns.
SELECT DISTINCT page_id, event_id, recv_time, item_code, ts_ms FROM tracking_log
