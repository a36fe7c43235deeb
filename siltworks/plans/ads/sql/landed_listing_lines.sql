SELECT array_to_string([
    regexp_replace(coalesce(value, ''), '[\t\r\n]', ' ', 'g')
    FOR value IN [sourcefile, personid, accountid, adid, json_payload]
], chr(9)) AS line
FROM ad_objects
