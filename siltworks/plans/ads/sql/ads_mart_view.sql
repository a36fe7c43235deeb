-- uses: ads_fact, ads_dim
SELECT * FROM ads_fact
LEFT JOIN (SELECT DISTINCT adid, type, status, finalurls FROM ads_dim) USING (adid)
