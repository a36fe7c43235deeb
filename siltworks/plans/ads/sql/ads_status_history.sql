-- uses: keyed_ad_listings
WITH sightings AS (
    SELECT personid, accountid, adid, landed_at, max(status) AS status
    FROM keyed_ad_listings GROUP BY ALL
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY personid, accountid, adid ORDER BY landed_at)
        - row_number() OVER (PARTITION BY personid, accountid, adid, status ORDER BY landed_at)
        AS stretch
    FROM sightings
)
SELECT
    personid, accountid, adid, min(landed_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY personid, accountid, adid ORDER BY valid_from) AS valid_to,
    status, count(*) AS listings
FROM numbered
GROUP BY personid, accountid, adid, status, stretch
