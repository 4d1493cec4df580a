-- Pieces 0 and 1 of page_id split on the literal '_'; position -1 is always null.
SELECT page_id,
       list_extract(string_split(page_id, '_'), 1) AS part0,
       CASE WHEN len(string_split(page_id, '_')) >= 2
            THEN list_extract(string_split(page_id, '_'), 2) END AS part1,
       CAST(NULL AS VARCHAR) AS part_neg
FROM tracking_log
