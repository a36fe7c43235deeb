-- uses: ads_staging
SELECT * FROM ads_staging
