SELECT source_table, sourcefile, landed_at, personid, accountid, mccid, adid, json_payload
FROM (
    SELECT 'ad_reports' AS source_table, * FROM ad_reports
    UNION ALL BY NAME SELECT 'ad_objects' AS source_table, * FROM ad_objects
    UNION ALL BY NAME SELECT 'ad_matches' AS source_table, * FROM ad_matches
    UNION ALL BY NAME SELECT 'ad_basic_reports' AS source_table, * FROM ad_basic_reports
)
