-- uses: report_records
SELECT * EXCLUDE (is_newest, is_newest_discovered, report_day) FROM report_records WHERE is_newest
