-- uses: claims_versions, claims_current, claims_dim_codes, ads_fact, ads_dim, ads_mart_build
WITH early_reports AS (
    SELECT sourcefile, max(landed_at) AS landed_at
    FROM ad_reports WHERE landed_at < '2024-03-31' GROUP BY ALL
),
early_objects AS (
    SELECT sourcefile, max(landed_at) AS landed_at
    FROM ad_objects WHERE landed_at < '2024-03-31' GROUP BY ALL
),
first_mart AS (
    SELECT pkey, date
    FROM ad_delivery_facts SEMI JOIN early_reports USING (sourcefile, landed_at)
    LEFT JOIN (
        SELECT DISTINCT adid, type, status, finalurls
        FROM ad_listing_lines SEMI JOIN early_objects USING (sourcefile, landed_at)
    ) USING (adid)
    QUALIFY count(pkey) OVER (PARTITION BY pkey) = 1
),
stored (table_name, layout_value) AS (
    SELECT 'claims_versions', service_provider FROM claims_versions
    UNION ALL SELECT 'claims_current', service_provider FROM claims_current
    UNION ALL SELECT 'claims_dim_providers', service_provider FROM claims_current
    UNION ALL SELECT 'claims_fact_items', claimant_id::TEXT FROM claims_current
    UNION ALL SELECT 'claims_dim_codes', claim_code FROM claims_dim_codes
    UNION ALL SELECT 'ads_fact', date FROM ads_fact
    UNION ALL SELECT 'ads_dim', accountid FROM ads_dim
    UNION ALL SELECT 'ads_mart', date FROM ads_mart_build
    UNION ALL SELECT 'ads_mart', date FROM first_mart ANTI JOIN ads_mart_build USING (pkey)
)
SELECT *, count(*) AS rows_by_name, count(*) AS rows_by_path FROM stored GROUP BY ALL
