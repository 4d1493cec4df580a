-- Column maxima per product currency over non-delete rows.
SELECT currency, max(weight) AS max_weight, max(price) AS max_price,
       max(product_name) AS max_name,
       max(CAST(timezone('UTC', update_time) AS DATE)) AS max_day,
       max(strftime(timezone('UTC', update_time), '%H:%M:%S.%g')) AS max_time,
       timezone('UTC', max(update_time)) AS max_update,
       max(weight > 20) AS max_heavy
FROM product_changes
WHERE op <> 'd'
GROUP BY currency
