-- uses: land_creative_performance
SELECT landing_key, count(*) AS records FROM land_creative_performance GROUP BY ALL
