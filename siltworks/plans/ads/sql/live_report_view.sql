SELECT * FROM ad_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY sourcefile)
