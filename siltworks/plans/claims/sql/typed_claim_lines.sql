-- Every line with its keys, its version, and the 20 typed claim columns as the struct "claim".
-- uses: claim_lines
WITH typed AS (
    SELECT
        *,
        string_split(fields.received_date, '/') AS mdy,
        try_cast(mdy[3] AS INT) AS short_year,
        struct_update(
            fields,
            claimant_id := try_cast(regexp_extract(fields.claimant_id, '^ *[+-]?\d+ *$') AS INT),
            claim_item_id :=
                try_cast(regexp_extract(fields.claim_item_id, '^ *[+-]?\d+ *$') AS INT),
            units := try_cast(regexp_extract(fields.units, '^ *[+-]?\d+ *$') AS INT),
            charge_amount := try_cast(fields.charge_amount AS DECIMAL(38, 0)),
            allowed_amount := try_cast(fields.allowed_amount AS DECIMAL(38, 0)),
            received_date := CASE WHEN regexp_full_match(fields.received_date, '\d\d?/\d\d?/\d\d')
                THEN try(make_date(1970 + (short_year + 30) % 100, mdy[1]::INT, mdy[2]::INT))
            END
        ) AS claim
    FROM claim_lines
),
named AS (
    SELECT
        *,
        '_dbt_utils_surrogate_key_null_' AS absent,
        concat_ws(
            '-',
            coalesce(claim.service_provider, absent),
            coalesce(claim.claimant_id::TEXT, absent),
            coalesce(claim.claim_item_id::TEXT, absent)
        ) AS item
    FROM typed
)
SELECT
    md5(item || '-' || coalesce(strftime(converted_at, '%Y-%m-%d %H:%M:%S.%g'), absent))
        AS primary_key,
    md5(item) AS item_key,
    row_number() OVER (PARTITION BY item ORDER BY converted_at NULLS LAST, _path, json_payload)
        AS item_key_version,
    _path, converted_at, landed_at, doc, fields, claim
FROM named
