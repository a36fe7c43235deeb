SELECT * FROM ad_basic_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY sourcefile)
