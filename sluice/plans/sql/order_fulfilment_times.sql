-- Per creation day: orders, paid and shipped orders, and percentiles of the seconds
-- from creation to payment and to shipping.
WITH typed AS (
    SELECT order_no, order_state,
           epoch(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS c,
           epoch(try_strptime(pay_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS p,
           epoch(try_strptime(update_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS u
    FROM order_states
),
per_order AS (
    SELECT order_no, min(c) AS created, min(p) - min(c) AS pay,
           min(u) FILTER (WHERE order_state = 3) - min(c) AS ship
    FROM typed GROUP BY order_no HAVING min(c) IS NOT NULL
),
per_day AS (
    SELECT CAST(make_timestamp(created * 1000000) AS DATE) AS create_date, count(*) AS orders,
           list_sort(list(pay) FILTER (WHERE pay IS NOT NULL)) AS pays,
           list_sort(list(ship) FILTER (WHERE ship IS NOT NULL)) AS ships
    FROM per_order GROUP BY 1
)
SELECT create_date, orders, coalesce(len(pays), 0) AS paid_orders,
       coalesce(len(ships), 0) AS shipped_orders,
       pays[(len(pays) * 50 + 99) // 100] AS pay_p50, pays[(len(pays) * 90 + 99) // 100] AS pay_p90,
       ships[(len(ships) * 50 + 99) // 100] AS ship_p50, ships[(len(ships) * 90 + 99) // 100] AS ship_p90
FROM per_day
