-- uses: ad_listing_lines
SELECT DISTINCT * EXCLUDE (landed_at, is_live) FROM ad_listing_lines WHERE is_live
