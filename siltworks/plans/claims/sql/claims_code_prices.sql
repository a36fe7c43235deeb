-- uses: priced_claim_items
WITH counted AS (
    SELECT *, revenue_code_procedure_description AS wording, count(wording) OVER (
        PARTITION BY claim_code, claim_code_modifier, claim_code_modifier_2, wording
    ) AS uses
    FROM priced_claim_items
)
SELECT
    claim_code, claim_code_modifier, claim_code_modifier_2,
    first(wording ORDER BY uses DESC, wording) AS description,
    count(*) AS item_count,
    count(DISTINCT service_provider) AS provider_count,
    quantile_cont(unit_charge, 0.25) AS p25,
    quantile_cont(unit_charge, 0.5) AS p50,
    quantile_cont(unit_charge, 0.75) AS p75,
    quantile_cont(unit_charge, 0.9) AS p90
FROM counted
GROUP BY ALL
