-- Newest message per key; a null value deletes the key.
SELECT msg_key, msg_value, msg_offset
FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC) AS rn
      FROM order_changes)
WHERE rn = 1 AND msg_value IS NOT NULL
