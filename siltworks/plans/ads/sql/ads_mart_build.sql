-- uses: ads_mart_view
SELECT * FROM ads_mart_view QUALIFY count(pkey) OVER (PARTITION BY pkey) = 1
