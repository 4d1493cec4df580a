-- pay_info of w_data[(w_es // 1000) - 1772323200 + 1], 1-based, null outside.
SELECT msg_offset, timezone('UTC', w_ts) AS w_ts, 'test' AS city_id,
       CASE WHEN (w_es // 1000) - 1772323200 + 1 BETWEEN 1 AND len(w_data)
            THEN w_data[(w_es // 1000) - 1772323200 + 1].pay_info END AS pay_info,
       w_type
FROM payment_log
