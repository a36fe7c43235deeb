-- uses: dated_ad_facts, ads_status_history
WITH labelled AS (
    SELECT *, (
        SELECT arg_max(status, valid_from) FROM ads_status_history AS history
        WHERE history.personid = facts.personid AND history.accountid = facts.accountid
            AND history.adid = facts.adid AND valid_from::DATE <= report_day
    ) AS status
    FROM dated_ad_facts AS facts
)
SELECT
    accountid, report_day, status, count(*) AS fact_rows,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(cost), 0) AS cost
FROM labelled
GROUP BY ALL
