-- uses: creative_content_lookup
SELECT kind, outcome, count(*) AS creatives FROM creative_content_lookup GROUP BY ALL
