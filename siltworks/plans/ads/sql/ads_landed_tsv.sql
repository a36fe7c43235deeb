SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE (landed_at)), '[\t\r\n]', ' ', 'g'), '')
FROM ad_reports
