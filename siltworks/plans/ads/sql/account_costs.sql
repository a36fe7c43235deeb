-- uses: ads_fact
SELECT accountid, sum(cost) * 1e6 AS cost_micros, sum(cost) AS cost FROM ads_fact GROUP BY ALL
