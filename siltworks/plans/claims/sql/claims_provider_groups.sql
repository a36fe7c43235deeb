-- uses: claims_dim_providers
WITH RECURSIVE sites AS (
    SELECT service_provider, service_address_2, service_address_3, count(*) AS items
    FROM claims_dim_providers WHERE service_provider IS NOT NULL GROUP BY ALL
),
reachable(service_provider, other) AS (
    SELECT service_provider, service_provider FROM sites
    UNION
    SELECT reachable.service_provider, far.service_provider
    FROM reachable
    JOIN sites AS near ON near.service_provider = other
    JOIN sites AS far USING (service_address_2, service_address_3)
),
members AS (
    SELECT service_provider, min(other) AS group_name FROM reachable GROUP BY ALL
)
SELECT DISTINCT
    service_provider, group_name,
    count(DISTINCT service_provider) OVER (PARTITION BY group_name) AS group_size,
    sum(items) OVER (PARTITION BY group_name)::BIGINT AS group_items
FROM members JOIN sites USING (service_provider)
