-- The fact rows that each delivery gives on its own.
-- uses: ad_report_lines
SELECT
    landed_at,
    is_live,
    md5(date || personid || accountid || adid || device || adnetworktype) AS pkey,
    sourcefile, personid, accountid, campaignid, adgroupid, interactioneventtypes,
    date, device, adnetworktype, adid,
    sum(metrics['impressions']::BIGINT)::BIGINT AS impressions,
    sum(metrics['clicks']::BIGINT)::BIGINT AS clicks,
    sum(metrics['cost']::DOUBLE) / 1e6 AS cost,
    sum(metrics['topimpressionpercentage']::FLOAT)::FLOAT AS topimpressionpercentage,
    sum(metrics['videoviews']::DOUBLE) AS videoviews,
    sum(metrics['viewthroughconversion']::DOUBLE) AS viewthroughconversion,
    sum(metrics['conversionsvalue']::DOUBLE) AS conversionsvalue,
    sum(metrics['conversions']::DOUBLE) AS conversions,
    sum(metrics['currentmodelattributedconversions']::DOUBLE) AS currentmodelattributedconversions,
    sum(metrics['currentmodelattributedconversionsvalue']::DOUBLE)
        AS currentmodelattributedconversionsvalue,
    sum(metrics['engagements']::DOUBLE) AS engagements,
    sum(metrics['absolutetopimpressionpercentage']::DOUBLE) AS absolutetopimpressionpercentage,
    sum(metrics['activeviewimpressions']::DOUBLE) AS activeviewimpressions,
    sum(metrics['activeviewmeasurability']::DOUBLE) AS activeviewmeasurability,
    sum(metrics['activeviewmeasurablecostmicros']::DOUBLE) AS activeviewmeasurablecostmicros,
    sum(metrics['activeviewmeasurableimpressions']::DOUBLE) AS activeviewmeasurableimpressions,
    sum(metrics['allconversionsvalue']::DOUBLE) AS allconversionsvalue,
    sum(metrics['allconversions']::DOUBLE) AS allconversions,
    sum(metrics['gmailforwards']::DOUBLE) AS gmailforwards,
    sum(metrics['gmailsaves']::DOUBLE) AS gmailsaves,
    sum(metrics['gmailseconfaryclicks']::DOUBLE) AS gmailseconfaryclicks,
    sum(metrics['interactions']::DOUBLE) AS interactions
FROM ad_report_lines
WHERE is_record
GROUP BY ALL
