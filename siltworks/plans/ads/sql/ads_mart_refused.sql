-- uses: ads_mart_view
SELECT *, if(pkey IS NULL, 'null_key', 'repeated_key') AS refusal
FROM ads_mart_view QUALIFY count(pkey) OVER (PARTITION BY pkey) <> 1
