-- uses: ads_mart_view
SELECT views.*, right_rows, right_sum
FROM (
    SELECT adid, count(*) AS left_rows, sum(impressions)::BIGINT AS left_sum
    FROM ads_mart_view GROUP BY ALL
) AS views
JOIN (
    SELECT adid, count(*) AS right_rows, sum(impressions)::BIGINT AS right_sum
    FROM ads_fact GROUP BY ALL
) AS facts ON views.adid IS NOT DISTINCT FROM facts.adid
