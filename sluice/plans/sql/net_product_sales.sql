-- Quantity per creation day and product over orders whose latest state is not 0.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no
                                                ORDER BY update_time DESC, msg_offset DESC) AS rn
                   FROM order_states)
    WHERE rn = 1 AND order_state <> 0
)
SELECT substring(l.create_time, 1, 10) AS create_date, d.product_code,
       CAST(sum(d.quantity) AS BIGINT) AS quantity
FROM latest l LEFT JOIN order_details d ON d.order_no = l.order_no
GROUP BY 1, 2
