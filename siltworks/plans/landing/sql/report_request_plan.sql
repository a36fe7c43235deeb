-- uses: account_fanout
SELECT
    platform, user_id, person_id, account_id, entity,
    DATE '2024-04-01' - age::INT AS report_day,
    CASE WHEN platform = 'professional' THEN format(
        'https://api.ads.example/rest/adAnalytics?q=analytics'
        || '&dateRange.start.year={0}&dateRange.start.month={1}&dateRange.start.day={2}'
        || '&dateRange.end.year={0}&dateRange.end.month={1}&dateRange.end.day={2}'
        || '&timeGranularity=DAILY&accounts=urn%3Ali%3AsponsoredAccount%3A{3}&pivot=CREATIVE'
        || '&fields=dateRange,impressions,clicks,landingPageClicks,companyPageClicks,'
        || 'totalEngagements,costInUsd,externalWebsiteConversions,'
        || 'externalWebsitePostClickConversions,externalWebsitePostViewConversions,'
        || 'oneClickLeads,pivot,pivotValue',
        year(report_day), month(report_day), day(report_day), account_id
    ) END AS url
FROM account_fanout, range(1, 91) AS ages(age)
WHERE kind = 'facts'
