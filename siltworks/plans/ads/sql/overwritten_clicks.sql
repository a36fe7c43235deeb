-- uses: ad_delivery_facts
SELECT
    sum(clicks)::BIGINT AS left_sum,
    sum(clicks) FILTER (is_live)::BIGINT AS right_sum,
    left_sum - right_sum AS diff
FROM ad_delivery_facts
