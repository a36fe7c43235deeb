-- Each metric column with its key under "metrics".
SELECT * FROM (VALUES
    ('impressions', 'impressions'),
    ('clicks', 'clicks'),
    ('cost', 'costMicros'),
    ('topimpressionpercentage', 'topImpressionPercentage'),
    ('videoviews', 'videoviews'),
    ('viewthroughconversion', 'viewThroughConversions'),
    ('conversionsvalue', 'conversionsValue'),
    ('conversions', 'conversions'),
    ('currentmodelattributedconversions', 'currentModelAttributedConversion'),
    ('currentmodelattributedconversionsvalue', 'currentModelAttributedConversionValue'),
    ('engagements', 'engagements'),
    ('absolutetopimpressionpercentage', 'absoluteTopImpressionPercentage'),
    ('activeviewimpressions', 'activeViewImpressions'),
    ('activeviewmeasurability', 'activeViewMeasurability'),
    ('activeviewmeasurablecostmicros', 'activeViewMeasurableCostMicros'),
    ('activeviewmeasurableimpressions', 'activeViewMeasurabieImpressions'),
    ('allconversionsvalue', 'allConversionsValue'),
    ('allconversions', 'allConversions'),
    ('gmailforwards', 'gmailForwards'),
    ('gmailsaves', 'gmailSaves'),
    ('gmailseconfaryclicks', 'gmailSecondaryClicks'),
    ('interactions', 'interactions')
) AS known(metric, metric_key)
