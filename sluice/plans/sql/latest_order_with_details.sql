-- Latest state of each order left-joined to its lines.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no
                                                ORDER BY update_time DESC, msg_offset DESC) AS rn
                   FROM order_states)
    WHERE rn = 1
)
SELECT l.order_no, l.order_state, l.create_time, l.update_time, d.msg_offset AS detail_offset,
       d.product_code, d.quantity
FROM latest l LEFT JOIN order_details d ON d.order_no = l.order_no
