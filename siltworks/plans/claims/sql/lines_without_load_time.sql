-- uses: claims_bronze
SELECT * FROM claims_bronze WHERE converted_at IS NULL
