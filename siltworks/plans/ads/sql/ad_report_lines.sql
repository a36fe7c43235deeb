-- Every report row with its fields as text. Markers have no fields and are no records.
-- uses: ad_metric_keys
SELECT
    sourcefile, landed_at, personid, accountid, adid,
    landed_at = max(landed_at) OVER (PARTITION BY sourcefile) AS is_live,
    coalesce(NOT contains(json_payload, 'no data'), false) AS is_record,
    CASE WHEN is_record THEN try_cast(json_payload AS JSON) END AS doc,
    json_value(doc, '$.campaign.id') ->> '$' AS campaignid,
    string_split(json_value(doc, '$.adGroup.baseAdGroup') ->> '$', '/')[-1] AS adgroupid,
    nullif((doc -> '$.metrics.interactionEventTypes')::TEXT, 'null') AS interactioneventtypes,
    json_value(doc, '$.segments.date') ->> '$' AS date,
    json_value(doc, '$.segments.device') ->> '$' AS device,
    json_value(doc, '$.segments.adNetworkType') ->> '$' AS adnetworktype,
    map(names, [json_value(doc, path) ->> '$' FOR path IN paths]) AS metrics
FROM ad_reports,
    (SELECT list(metric) AS names, list('$.metrics.' || metric_key) AS paths FROM ad_metric_keys)
