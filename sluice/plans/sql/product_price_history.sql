-- Product versions as validity intervals, the open one marked current.
SELECT msg_offset, product_id, price, currency, timezone('UTC', update_time) AS valid_from,
       timezone('UTC', valid_to) AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(update_time) OVER (PARTITION BY product_id
                                        ORDER BY update_time, msg_offset) AS valid_to
      FROM product_changes)
WHERE op <> 'd' AND (valid_to IS NULL OR valid_to > update_time)
