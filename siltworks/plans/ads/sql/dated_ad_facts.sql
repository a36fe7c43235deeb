-- uses: ads_fact
SELECT *, try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d$') AS DATE) AS report_day
FROM ads_fact
WHERE report_day IS NOT NULL
