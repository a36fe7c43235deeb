-- uses: ads_dim
SELECT DISTINCT adid, type, details FROM ads_dim
