-- uses: ads_mart_build
WITH early_reports AS (
    SELECT sourcefile, max(landed_at) AS landed_at
    FROM ad_reports WHERE landed_at < '2024-03-01' GROUP BY ALL
),
early_objects AS (
    SELECT sourcefile, max(landed_at) AS landed_at
    FROM ad_objects WHERE landed_at < '2024-03-01' GROUP BY ALL
),
first_run AS (
    SELECT * EXCLUDE (landed_at, is_live)
    FROM ad_delivery_facts SEMI JOIN early_reports USING (sourcefile, landed_at)
    LEFT JOIN (
        SELECT DISTINCT adid, type, status, finalurls
        FROM ad_listing_lines SEMI JOIN early_objects USING (sourcefile, landed_at)
    ) USING (adid)
    QUALIFY count(pkey) OVER (PARTITION BY pkey) = 1
)
SELECT *, if(pkey IN (SELECT pkey FROM first_run), 'updated', 'inserted') AS action
FROM ads_mart_build
UNION ALL
SELECT *, 'kept' FROM first_run ANTI JOIN ads_mart_build USING (pkey)
