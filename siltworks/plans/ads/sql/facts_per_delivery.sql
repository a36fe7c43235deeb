-- uses: ad_delivery_facts
SELECT
    pkey, sourcefile, personid, accountid, campaignid, adgroupid, interactioneventtypes,
    date, device, adnetworktype, adid,
    * EXCLUDE (
        pkey, sourcefile, personid, accountid, campaignid, adgroupid, interactioneventtypes,
        date, device, adnetworktype, adid, is_live
    )
FROM ad_delivery_facts
