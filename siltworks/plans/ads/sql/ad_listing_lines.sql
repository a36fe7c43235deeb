-- Every listing record with its dimension columns.
WITH records AS (
    SELECT
        *,
        landed_at = max(landed_at) OVER (PARTITION BY sourcefile) AS is_live,
        try_cast(json_payload AS JSON) -> '$.adGroupAd' AS ad,
        json_value(ad, '$.status') ->> '$' AS status,
        json_value(ad, '$.ad.type') ->> '$' AS type
    FROM ad_objects
    QUALIFY NOT contains(json_payload, 'no data')
)
SELECT
    landed_at,
    is_live,
    md5(personid || accountid || adid || status) AS pkey,
    sourcefile, personid, accountid, adid, status, type,
    if(type = 'EXPANDED_TEXT_AD', nullif((ad -> '$.ad.expandedTextAd')::TEXT, 'null'), 'unknown')
        AS details,
    nullif((ad -> '$.ad.finalUrls')::TEXT, 'null') AS finalurls,
    json_value(ad, '$.ad.addedByGoogleAds') ->> '$' AS addedbygoogleads,
    json_value(ad, '$.policySummary.approvalStatus') ->> '$' AS approvalstatus,
    string_split(json_value(ad, '$.adGroup') ->> '$', '/')[-1] AS adgroupid
FROM records
