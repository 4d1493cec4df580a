-- The order lines of the greatest creation day only.
SELECT msg_offset, order_no, product_code, quantity, create_time, update_time,
       substring(create_time, 1, 10) AS create_date
FROM order_details
WHERE substring(create_time, 1, 10) = (SELECT max(substring(create_time, 1, 10))
                                       FROM order_details)
