-- uses: typed_claim_lines
SELECT fields.received_date AS text, count(*) AS line_count, claim.received_date
FROM typed_claim_lines GROUP BY ALL
