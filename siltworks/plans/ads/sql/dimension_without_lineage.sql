-- uses: ads_dim
SELECT * EXCLUDE (pkey, sourcefile, personid) FROM ads_dim
