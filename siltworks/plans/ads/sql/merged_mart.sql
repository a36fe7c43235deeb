-- uses: ads_mart_build
SELECT * FROM ads_mart_build
