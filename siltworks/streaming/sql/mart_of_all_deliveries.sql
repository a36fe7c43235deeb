-- uses: ad_delivery_facts, ads_dim
WITH accepted AS (
    SELECT * FROM ad_delivery_facts
    LEFT JOIN (SELECT DISTINCT adid, type, status, finalurls FROM ads_dim) USING (adid)
    QUALIFY count(pkey) OVER (PARTITION BY sourcefile, landed_at, pkey) = 1
)
SELECT * EXCLUDE (landed_at, is_live) FROM accepted
QUALIFY row_number() OVER (PARTITION BY pkey ORDER BY landed_at DESC, sourcefile DESC) = 1
