-- uses: ad_report_lines
SELECT
    sourcefile, landed_at, adid,
    metrics['impressions']::BIGINT AS impressions,
    metrics['clicks']::BIGINT AS clicks,
    metrics['cost']::DOUBLE AS cost,
    metrics['topimpressionpercentage']::FLOAT AS topimpressionpercentage,
    metrics['videoviews']::DOUBLE AS videoviews,
    metrics['viewthroughconversion']::DOUBLE AS viewthroughconversion,
    metrics['conversionsvalue']::DOUBLE AS conversionsvalue,
    metrics['conversions']::DOUBLE AS conversions,
    metrics['currentmodelattributedconversions']::DOUBLE AS currentmodelattributedconversions,
    metrics['currentmodelattributedconversionsvalue']::DOUBLE
        AS currentmodelattributedconversionsvalue,
    metrics['engagements']::DOUBLE AS engagements,
    metrics['absolutetopimpressionpercentage']::DOUBLE AS absolutetopimpressionpercentage,
    metrics['activeviewimpressions']::DOUBLE AS activeviewimpressions,
    metrics['activeviewmeasurability']::DOUBLE AS activeviewmeasurability,
    metrics['activeviewmeasurablecostmicros']::DOUBLE AS activeviewmeasurablecostmicros,
    metrics['activeviewmeasurableimpressions']::DOUBLE AS activeviewmeasurableimpressions,
    metrics['allconversionsvalue']::DOUBLE AS allconversionsvalue,
    metrics['allconversions']::DOUBLE AS allconversions,
    metrics['gmailforwards']::DOUBLE AS gmailforwards,
    metrics['gmailsaves']::DOUBLE AS gmailsaves,
    metrics['gmailseconfaryclicks']::DOUBLE AS gmailseconfaryclicks,
    metrics['interactions']::DOUBLE AS interactions
FROM ad_report_lines WHERE is_record
