-- Every order line with its creation day partition.
SELECT msg_offset, order_no, product_code, quantity, create_time, update_time,
       substring(create_time, 1, 10) AS create_date
FROM order_details
