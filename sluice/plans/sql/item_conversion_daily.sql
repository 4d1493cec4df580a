-- Daily exposures, clicks and CTR per item over distinct lines; events trimmed
-- and compared without case.
WITH lines AS (
    SELECT DISTINCT page_id, event_id, recv_time, item_code, ts_ms FROM tracking_log
    WHERE ts_ms IS NOT NULL AND item_code IS NOT NULL
),
counted AS (
    SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, item_code,
           count(*) FILTER (WHERE lower(trim(event_id)) = 'exposure') AS exposures,
           count(*) FILTER (WHERE lower(trim(event_id)) = 'click') AS clicks
    FROM lines GROUP BY 1, 2
)
SELECT day, item_code, exposures, clicks,
       CASE WHEN exposures > 0 THEN CAST(clicks AS DOUBLE) / exposures END AS ctr
FROM counted
WHERE exposures + clicks > 0
