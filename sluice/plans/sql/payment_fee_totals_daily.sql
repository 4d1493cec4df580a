-- Daily message and element counts and fee totals per source table.
WITH elems AS (
    SELECT msg_offset, unnest(w_data) AS e FROM payment_log WHERE NOT w_isddl
),
fees AS (
    SELECT msg_offset, sum(e.online_fee) AS online_fee, sum(e.account_pay_fee) AS account_pay_fee
    FROM elems GROUP BY msg_offset
)
SELECT CAST(timezone('UTC', p.w_ts) AS DATE) AS day, p.w_table, count(*) AS messages,
       CAST(sum(coalesce(len(p.w_data), 0)) AS BIGINT) AS elements,
       sum(f.online_fee) AS online_fee, sum(f.account_pay_fee) AS account_pay_fee
FROM payment_log p LEFT JOIN fees f USING (msg_offset)
WHERE NOT p.w_isddl
GROUP BY 1, 2
