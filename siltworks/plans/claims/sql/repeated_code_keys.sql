-- uses: claims_dim_codes
SELECT primary_key, count(*) AS row_count FROM claims_dim_codes GROUP BY ALL HAVING row_count > 1
