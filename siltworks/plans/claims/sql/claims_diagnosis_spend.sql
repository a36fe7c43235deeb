-- uses: claims_fact_items
SELECT
    diagnostic_code,
    count(*) AS item_count,
    count(DISTINCT claimant_id) AS claimant_count,
    coalesce(sum(allowed_amount), 0) AS allowed_total,
    count(*) FILTER (diagnostic_code = diagnostic_code_1) AS main_item_count,
    coalesce(sum(allowed_amount) FILTER (diagnostic_code = diagnostic_code_1), 0)
        AS main_allowed_total
FROM (
    SELECT *, unnest(list_distinct([*COLUMNS('^diagnostic_code_')])) AS diagnostic_code
    FROM claims_fact_items
)
GROUP BY ALL
