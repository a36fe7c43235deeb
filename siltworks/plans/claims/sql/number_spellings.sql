-- uses: claim_field_texts
SELECT
    column_name, text, count(*) AS line_count,
    try_cast(regexp_extract(text, '^ *[+-]?\d+ *$') AS INT) AS as_integer,
    try_cast(text AS DECIMAL(38, 0)) AS as_amount
FROM claim_field_texts
UNPIVOT INCLUDE NULLS (text FOR column_name IN (charge_amount, allowed_amount, units))
GROUP BY ALL
