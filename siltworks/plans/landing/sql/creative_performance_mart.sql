-- uses: report_records
WITH daily AS (
    SELECT
        user_hash, person_id, account_id, report_day, entity_id AS creative_urn,
        sum(counts[1])::BIGINT AS impressions, sum(counts[2])::BIGINT AS clicks,
        sum(counts[3])::BIGINT AS conversions,
        sum(try_cast(json_payload ->> 'costInUsd' AS DOUBLE)) AS cost
    FROM (
        SELECT *, [
            try_cast(regexp_extract(json_payload ->> name, '^ *[+-]?\d+ *$') AS BIGINT)
            FOR name IN ['impressions', 'clicks', 'externalWebsiteConversions']
        ] AS counts
        FROM report_records WHERE is_newest AND entity_id <> ''
    )
    GROUP BY ALL
),
newest AS (
    SELECT DISTINCT ON (folder, entity_id)
        folder, entity_id, json_value(json_payload, '$.name') ->> '$' AS name,
        string_split(json_value(
            json_payload, if(folder = 'dims/creatives', '$.campaign', '$.campaignGroup')
        ) ->> '$', ':')[-1] AS parent
    FROM listed_records WHERE entity_id <> ''
    ORDER BY folder, entity_id, run_day DESC, json_payload DESC
)
SELECT
    user_hash, person_id, account_id, report_day, creative_urn,
    creative.parent AS campaign_id, campaign.name AS campaign_name,
    campaign.parent AS campaign_group_id, owner.name AS campaign_group_name,
    impressions, clicks, conversions, cost
FROM daily
LEFT JOIN newest AS creative
    ON creative.folder = 'dims/creatives' AND creative.entity_id = creative_urn
LEFT JOIN newest AS campaign
    ON campaign.folder = 'dims/campaigns' AND campaign.entity_id = creative.parent
LEFT JOIN newest AS owner
    ON owner.folder = 'dims/campaigngroups' AND owner.entity_id = campaign.parent
