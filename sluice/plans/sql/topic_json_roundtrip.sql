-- The round trip returns exactly its input rows.
SELECT msg_offset, w_es, w_type, w_isddl, w_data, timezone('UTC', w_ts) AS w_ts, w_table
FROM payment_log
