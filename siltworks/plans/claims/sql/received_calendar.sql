-- uses: claims_current
SELECT
    received_date, count(*) AS item_count,
    year(received_date) AS year, month(received_date) AS month, day(received_date) AS day
FROM claims_current GROUP BY ALL
