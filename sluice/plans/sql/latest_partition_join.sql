-- Order lines left-joined by product to the newest day of the daily product
-- snapshot (lines and quantity per creation day and product).
WITH lines AS (
    SELECT *, substring(create_time, 1, 10) AS create_date FROM order_details
),
snap AS (
    SELECT create_date, product_code, count(*) AS day_lines,
           CAST(sum(quantity) AS BIGINT) AS day_quantity
    FROM lines GROUP BY 1, 2
),
newest AS (SELECT * FROM snap WHERE create_date = (SELECT max(create_date) FROM snap))
SELECT l.msg_offset, l.order_no, l.product_code, l.quantity, n.create_date AS snapshot_date,
       n.day_lines, n.day_quantity
FROM lines l
LEFT JOIN newest n ON n.product_code = l.product_code
