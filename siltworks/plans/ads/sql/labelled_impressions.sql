-- uses: ads_mart_view
SELECT pkey, adid, impressions, type, status, finalurls FROM ads_mart_view
