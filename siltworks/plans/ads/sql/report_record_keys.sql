-- uses: ad_report_lines
SELECT
    date, personid, accountid, adid, device, adnetworktype,
    md5(date || personid || accountid || adid || device || adnetworktype) AS pkey
FROM ad_report_lines WHERE is_record AND is_live
