-- uses: typed_claim_lines
WITH known AS (
    SELECT *, count(*) OVER item AS known_versions
    FROM typed_claim_lines WHERE landed_at <= '2024-03-30 12:00:00'
    WINDOW item AS (PARTITION BY item_key)
    QUALIFY item_key_version = max(item_key_version) OVER item
),
present AS (
    SELECT item_key, arg_max(claim, item_key_version) AS by_now FROM typed_claim_lines GROUP BY ALL
)
SELECT
    primary_key, item_key, known_versions AS item_key_version, _path, converted_at, claim.*,
    claim IS DISTINCT FROM by_now AS changed_since
FROM known JOIN present USING (item_key)
