SELECT * FROM ad_objects QUALIFY landed_at = max(landed_at) OVER (PARTITION BY sourcefile)
