-- uses: ads_fact, keyed_ad_listings
WITH newest AS (
    SELECT DISTINCT ON (adid) adid, list_distinct(
        [url ->> '$' FOR url IN json_extract(finalurls, '$[*]') IF json_type(url) = 'VARCHAR']
    ) AS urls
    FROM keyed_ad_listings
    ORDER BY adid, landed_at DESC, finalurls DESC NULLS LAST
),
shares AS (
    SELECT
        accountid, adid, cost, conversions, greatest(len(urls), 1) AS parts,
        unnest(if(len(urls) > 0, urls, [NULL])) AS final_url
    FROM ads_fact LEFT JOIN newest USING (adid)
)
SELECT
    accountid, final_url, count(DISTINCT adid) AS ad_count,
    coalesce(sum(cost / parts), 0) AS cost, coalesce(sum(conversions / parts), 0) AS conversions
FROM shares
GROUP BY ALL
