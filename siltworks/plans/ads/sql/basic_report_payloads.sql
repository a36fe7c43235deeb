SELECT regexp_replace(coalesce(json_payload, ''), '[\t\r\n]', ' ', 'g') AS json_payload
FROM ad_basic_reports
