-- uses: claims_bronze
SELECT _path, converted_at, count(*) AS line_count FROM claims_bronze GROUP BY ALL
