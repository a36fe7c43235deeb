-- uses: ads_mart_build
WITH marts AS (
    SELECT 'ads_mart_view' AS model, adid, impressions FROM ads_mart_view
    UNION ALL
    SELECT 'ads_mart_build', adid, impressions FROM ads_mart_build
),
sums(model, mode, left_sum, right_sum) AS (
    SELECT model, 'joined', sum(marts.impressions)::BIGINT, sum(ads_fact.impressions)::BIGINT
    FROM marts LEFT JOIN ads_fact USING (adid) GROUP BY model
    UNION ALL
    SELECT
        model, 'totals', sum(impressions)::BIGINT, (SELECT sum(impressions)::BIGINT FROM ads_fact)
    FROM marts GROUP BY model
)
SELECT *, left_sum - right_sum AS diff, coalesce(diff = 0, true) AS passed FROM sums
