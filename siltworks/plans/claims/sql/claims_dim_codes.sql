-- uses: claims_current
SELECT DISTINCT
    md5(array_to_string([
        coalesce(part, '_dbt_utils_surrogate_key_null_')
        FOR part IN [claim_code, claim_code_modifier, claim_code_modifier_2]
    ], '-')) AS primary_key,
    claim_code, revenue_code_procedure_description, claim_code_modifier, claim_code_modifier_2
FROM claims_current
