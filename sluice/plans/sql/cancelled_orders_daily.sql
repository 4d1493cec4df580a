-- Per creation day: orders, those ending cancelled or completed, cancel rate.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no
                                                ORDER BY update_time DESC, msg_offset DESC) AS rn
                   FROM order_states)
    WHERE rn = 1
)
SELECT substring(create_time, 1, 10) AS create_date, count(DISTINCT order_no) AS orders,
       count(*) FILTER (WHERE order_state = 0) AS cancelled,
       count(*) FILTER (WHERE order_state IN (2, 3)) AS completed,
       CAST(count(*) FILTER (WHERE order_state = 0) AS DOUBLE) / count(DISTINCT order_no)
           AS cancel_rate
FROM latest GROUP BY 1
