-- uses: ads_fact, ads_dim
SELECT model, 'pkey' AS column_name, pkey AS key_value, count(*) AS row_count
FROM (SELECT 'ads_fact' AS model, pkey FROM ads_fact UNION ALL SELECT 'ads_dim', pkey FROM ads_dim)
GROUP BY ALL
