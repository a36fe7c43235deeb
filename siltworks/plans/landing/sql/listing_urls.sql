-- uses: due_report_days
WITH listings(entity, resource) AS (VALUES
    ('campaigngroups', 'adCampaignGroups?pageSize=100&q=search&search=(status:(values:List('
        || 'ACTIVE,ARCHIVED,CANCELED,DRAFT,PAUSED,PENDING_DELETION,REMOVED)))'),
    ('campaigns', 'adCampaigns?pageSize=100&q=search&search=(status:(values:List('
        || 'ACTIVE,ARCHIVED,CANCELED,DRAFT,PAUSED,PENDING_DELETION,REMOVED,COMPLETED)))'),
    ('creatives', 'creatives?pageSize=100&campaigns=List()&q=criteria')
)
SELECT DISTINCT
    account_id, entity,
    'https://api.ads.example/rest/adAccounts/' || account_id || '/' || resource
        || '&sortOrder=DESCENDING' AS url
FROM due_report_days, listings
