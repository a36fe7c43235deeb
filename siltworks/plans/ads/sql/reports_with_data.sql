SELECT * FROM ad_reports WHERE NOT contains(json_payload, 'no data')
