-- Every snapshot line with its load time, its parsed object, and that object's fields as text.
SELECT
    file_path AS _path,
    landed_at,
    json_payload,
    coalesce(string_split(file_path, '/')[-2], '') AS load_name,
    CASE WHEN regexp_full_match(load_name, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
        THEN date_trunc('millisecond', try_cast(load_name AS TIMESTAMP) + INTERVAL 500 MICROSECOND)
    END AS converted_at,
    CASE WHEN try(json_type(json_payload)) = 'OBJECT' THEN json_payload::JSON END AS doc,
    struct_pack(
        claimant_id := json_value(doc, '$.CLAIMANT_ID') ->> '$',
        claim_item_id := json_value(doc, '$.CLAIM_ITEM_ID') ->> '$',
        type := json_value(doc, '$.TYPE') ->> '$',
        received_date := json_value(doc, '$.RECEIVED_DATE') ->> '$',
        charge_amount := json_value(doc, '$.CHARGE_AMT') ->> '$',
        allowed_amount := json_value(doc, '$.ALLOWED_AMT') ->> '$',
        diagnostic_code_1 := json_value(doc, '$.DIAG_CODE_1') ->> '$',
        diagnostic_code_2 := json_value(doc, '$.DIAG_CODE_2') ->> '$',
        diagnostic_code_3 := json_value(doc, '$.DIAG_CODE_3') ->> '$',
        diagnostic_code_4 := json_value(doc, '$.DIAG_CODE_4') ->> '$',
        diagnostic_code_5 := json_value(doc, '$.DIAG_CODE_5') ->> '$',
        claim_code := json_value(doc, '$.CLAIM_CODE') ->> '$',
        revenue_code_procedure_description :=
            json_value(doc, '$."RevCode/PROCEDURE_DESCRIPTION"') ->> '$',
        claim_code_modifier := json_value(doc, '$.CLAIM_CODE_MODIFIER') ->> '$',
        claim_code_modifier_2 := json_value(doc, '$.CLAIM_CODE_MODIFIER_2') ->> '$',
        units := json_value(doc, '$.units') ->> '$',
        oi_in_network := json_value(doc, '$.OI_IN_NETWORK') ->> '$',
        service_provider := json_value(doc, '$.SERVICE_PROVIDER') ->> '$',
        service_address_3 := json_value(doc, '$.SERVICE_ADDRESSS_3') ->> '$',
        service_address_2 := json_value(doc, '$.SERVICE_ADDRESSS_2') ->> '$'
    ) AS fields
FROM claim_snapshots
