-- uses: claims_checked_values, ad_key_counts
SELECT * FROM (
    SELECT model, column_name, key_value, count(*) AS row_count
    FROM claims_checked_values WHERE must_be_unique GROUP BY ALL
    UNION ALL
    SELECT * FROM ad_key_counts
)
WHERE key_value IS NOT NULL AND row_count > 1
