-- Every pair of a state message and a line message with the same order number.
SELECT s.msg_offset AS state_offset, d.msg_offset AS detail_offset, s.order_no, s.order_state,
       d.product_code, d.quantity
FROM order_states s JOIN order_details d ON d.order_no = s.order_no
