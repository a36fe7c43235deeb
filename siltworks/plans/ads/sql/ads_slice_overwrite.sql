SELECT
    *,
    CASE
        WHEN landed_at < '2024-03-01' THEN 'kept'
        WHEN min(landed_at) OVER file < '2024-03-01' THEN 'replaced'
        ELSE 'added'
    END AS action
FROM ad_reports
WINDOW file AS (PARTITION BY sourcefile)
QUALIFY landed_at = max(landed_at) OVER file
