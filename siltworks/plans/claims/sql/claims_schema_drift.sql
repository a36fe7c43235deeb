-- uses: claim_lines
WITH objects AS (
    SELECT
        converted_at,
        list_distinct(json_keys(doc)) AS present,
        [
            'CLAIMANT_ID', 'CLAIM_ITEM_ID', 'TYPE', 'RECEIVED_DATE', 'CHARGE_AMT', 'ALLOWED_AMT',
            'DIAG_CODE_1', 'DIAG_CODE_2', 'DIAG_CODE_3', 'DIAG_CODE_4', 'DIAG_CODE_5', 'CLAIM_CODE',
            'RevCode/PROCEDURE_DESCRIPTION', 'CLAIM_CODE_MODIFIER', 'CLAIM_CODE_MODIFIER_2',
            'units', 'OI_IN_NETWORK', 'SERVICE_PROVIDER', 'SERVICE_ADDRESSS_3', 'SERVICE_ADDRESSS_2'
        ] AS expected,
        count(*) OVER (PARTITION BY converted_at) AS load_lines
    FROM claim_lines WHERE doc IS NOT NULL
)
SELECT
    converted_at, json_key, if(json_key IN expected, 'missing', 'unexpected') AS drift,
    count(*) AS line_count, load_lines
FROM (SELECT *, unnest(list_distinct(present || expected)) AS json_key FROM objects)
WHERE (json_key IN expected) <> (json_key IN present)
GROUP BY ALL
