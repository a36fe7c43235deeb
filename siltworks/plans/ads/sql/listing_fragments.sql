SELECT
    sourcefile, adid,
    nullif((ad -> 'expandedTextAd')::TEXT, 'null') AS details,
    nullif((ad -> 'finalUrls')::TEXT, 'null') AS finalurls
FROM (SELECT *, try_cast(json_payload AS JSON) -> '$.adGroupAd.ad' AS ad FROM ad_objects)
