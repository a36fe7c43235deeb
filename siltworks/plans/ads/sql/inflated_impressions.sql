-- uses: ads_sums_match
SELECT * EXCLUDE (model) FROM ads_sums_match
WHERE model = 'ads_mart_view' AND mode = 'totals' AND NOT passed
