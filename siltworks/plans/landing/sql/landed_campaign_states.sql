-- uses: land_campaigns
SELECT json_payload ->> 'status' AS status, count(*) AS records FROM land_campaigns GROUP BY ALL
