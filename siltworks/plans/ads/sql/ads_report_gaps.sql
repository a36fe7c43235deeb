WITH covered AS (
    SELECT DISTINCT personid, accountid,
        try_cast(regexp_extract(sourcefile, ':(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS day
    FROM ad_reports
    WHERE personid IS NOT NULL AND accountid IS NOT NULL AND day IS NOT NULL
),
calendar AS (
    SELECT personid, accountid, unnest(range(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM covered GROUP BY personid, accountid
),
missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY personid, accountid ORDER BY day)::INT AS gap
    FROM calendar ANTI JOIN covered USING (personid, accountid, day)
)
SELECT
    personid, accountid, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days,
    count(*) FILTER (DATE '2024-04-01' - day BETWEEN 1 AND 90)::INT AS refetchable_days
FROM missing
GROUP BY personid, accountid, gap
