-- Price times 100.0, id plus one, and the UTC day number and date of update_time.
SELECT msg_offset, CAST(price * 100.0 AS DECIMAL(14,5)) AS price_x100,
       product_id + 1 AS id_plus_one,
       CAST(CAST(timezone('UTC', update_time) AS DATE) - DATE '1970-01-01' AS INTEGER) AS epoch_day,
       CAST(timezone('UTC', update_time) AS DATE) AS day_date
FROM product_changes
WHERE op <> 'd'
