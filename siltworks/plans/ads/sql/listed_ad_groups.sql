SELECT DISTINCT
    json_value(try_cast(json_payload AS JSON), '$.adGroupAd.adGroup') ->> '$' AS name,
    string_split(name, '/')[-1] AS adgroupid
FROM ad_objects
