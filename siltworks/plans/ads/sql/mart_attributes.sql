-- uses: ads_dim
SELECT DISTINCT adid, type, status, finalurls FROM ads_dim
