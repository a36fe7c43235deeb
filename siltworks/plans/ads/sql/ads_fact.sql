-- uses: ad_delivery_facts
SELECT * EXCLUDE (landed_at, is_live) FROM ad_delivery_facts WHERE is_live
