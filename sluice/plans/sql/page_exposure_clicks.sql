-- Exposure and click counts per page and day-minute label ('d H：m').
WITH parsed AS (
    SELECT page_id, event_id, TRY_STRPTIME(recv_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM tracking_log
    WHERE event_id IN ('exposure', 'click')
),
labelled AS (
    SELECT page_id, event_id,
           CAST(day(t) AS VARCHAR) || ' ' || CAST(hour(t) AS VARCHAR) || '：'
               || CAST(minute(t) AS VARCHAR) AS ts
    FROM parsed WHERE t IS NOT NULL
)
SELECT 'ZL_001' || '$' || coalesce(page_id, 'n/a') || '$' || coalesce(ts, 'n/a') AS doc_id,
       'ZL_001' AS aggId, page_id AS pageId, ts,
       count(*) FILTER (WHERE event_id = 'exposure') AS expoCnt,
       count(*) FILTER (WHERE event_id = 'click') AS clkCnt
FROM labelled
GROUP BY page_id, ts
