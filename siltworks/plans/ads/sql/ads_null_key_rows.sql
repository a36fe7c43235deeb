-- uses: ads_fact, ads_dim
WITH keyless AS (
    SELECT 'ads_fact' AS model, sourcefile, personid, accountid, adid, MAP {
        'date': date, 'personid': personid, 'accountid': accountid, 'adid': adid,
        'device': device, 'adnetworktype': adnetworktype} AS inputs
    FROM ads_fact WHERE pkey IS NULL
    UNION ALL
    SELECT 'ads_dim', sourcefile, personid, accountid, adid, MAP {
        'personid': personid, 'accountid': accountid, 'adid': adid, 'status': status}
    FROM ads_dim WHERE pkey IS NULL
)
SELECT
    * EXCLUDE (inputs),
    array_to_string([input.key FOR input IN map_entries(inputs) IF input.value IS NULL], ',')
        AS missing_columns
FROM keyless
