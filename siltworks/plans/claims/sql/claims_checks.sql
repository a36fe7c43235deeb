-- uses: claims_checked_values
WITH counted AS (
    SELECT *, count(*) AS row_count FROM claims_checked_values GROUP BY ALL
),
results AS (
    SELECT model, column_name, 'not_null' AS test, sum(if(key_value IS NULL, row_count, 0)) AS found
    FROM counted GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'unique', count(key_value) FILTER (row_count > 1)
    FROM counted WHERE must_be_unique GROUP BY ALL
)
SELECT model, column_name, test, found::BIGINT AS failures, found = 0 AS passed FROM results
