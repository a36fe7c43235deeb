-- uses: ads_staging
WITH RECURSIVE nodes(source_table, row_id, path, node) AS (
    SELECT source_table, row_number() OVER (), NULL::TEXT, json_payload::JSON
    FROM ads_staging
    WHERE source_table IN ('ad_reports', 'ad_objects') AND try(json_type(json_payload)) = 'OBJECT'
    UNION ALL
    SELECT source_table, row_id, if(key IS NULL, path || '[]', concat_ws('.', path, key)), child
    FROM (
        SELECT *, unnest(json_keys(node)) AS key,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
)
SELECT
    source_table, path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node))
    END AS value_kind,
    count(DISTINCT row_id) AS row_count
FROM nodes
WHERE path IS NOT NULL
    AND (json_type(node) NOT IN ('OBJECT', 'ARRAY') OR node::TEXT IN ('{}', '[]'))
GROUP BY ALL
