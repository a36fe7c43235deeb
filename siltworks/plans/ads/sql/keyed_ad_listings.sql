-- uses: ad_listing_lines
SELECT * FROM ad_listing_lines WHERE is_live AND pkey IS NOT NULL
