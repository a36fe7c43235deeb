"""Field definitions and key columns for ad reports and ad listings."""

from __future__ import annotations

from siltworks.operators.shred import JSON, Field

# Report dimensions. The ad group arrives as a resource name that ends in its id.
REPORT_FIELDS = (
    Field("campaignid", "campaign.id"),
    Field("adgroupid", "adGroup.baseAdGroup"),
    Field("interactioneventtypes", "metrics.interactionEventTypes", JSON),
    Field("date", "segments.date"),
    Field("device", "segments.device"),
    Field("adnetworktype", "segments.adNetworkType"),
)

# Metrics to sum. Several names and keys look misspelt, but existing marts depend on them.
METRIC_FIELDS = tuple(
    Field(name, f"metrics.{key}", type_name)
    for name, key, type_name in (
        ("impressions", "impressions", "bigint"),
        ("clicks", "clicks", "bigint"),
        ("cost", "costMicros", "double"),
        ("topimpressionpercentage", "topImpressionPercentage", "float"),
        ("videoviews", "videoviews", "double"),
        ("viewthroughconversion", "viewThroughConversions", "double"),
        ("conversionsvalue", "conversionsValue", "double"),
        ("conversions", "conversions", "double"),
        (
            "currentmodelattributedconversions",
            "currentModelAttributedConversion",
            "double",
        ),
        (
            "currentmodelattributedconversionsvalue",
            "currentModelAttributedConversionValue",
            "double",
        ),
        ("engagements", "engagements", "double"),
        (
            "absolutetopimpressionpercentage",
            "absoluteTopImpressionPercentage",
            "double",
        ),
        ("activeviewimpressions", "activeViewImpressions", "double"),
        ("activeviewmeasurability", "activeViewMeasurability", "double"),
        ("activeviewmeasurablecostmicros", "activeViewMeasurableCostMicros", "double"),
        (
            "activeviewmeasurableimpressions",
            "activeViewMeasurabieImpressions",
            "double",
        ),
        ("allconversionsvalue", "allConversionsValue", "double"),
        ("allconversions", "allConversions", "double"),
        ("gmailforwards", "gmailForwards", "double"),
        ("gmailsaves", "gmailSaves", "double"),
        ("gmailseconfaryclicks", "gmailSecondaryClicks", "double"),
        ("interactions", "interactions", "double"),
    )
)

# Ad attributes extracted from listings.
LISTING_FIELDS = (
    Field("status", "adGroupAd.status"),
    Field("type", "adGroupAd.ad.type"),
    Field("details", "adGroupAd.ad.expandedTextAd", JSON),
    Field("finalurls", "adGroupAd.ad.finalUrls", JSON),
    Field("addedbygoogleads", "adGroupAd.ad.addedByGoogleAds"),
    Field("approvalstatus", "adGroupAd.policySummary.approvalStatus"),
    Field("adgroupid", "adGroupAd.adGroup"),
)

METRICS = tuple(field.name for field in METRIC_FIELDS)
ATTRIBUTES = tuple(field.name for field in LISTING_FIELDS)
HEADLINE_METRICS = ("impressions", "clicks", "cost", "conversions")

AD_KEY = ("personid", "accountid", "adid")
LANDED_LINE_COLUMNS = ("sourcefile", *AD_KEY, "json_payload")
FACT_GRAIN = (
    "sourcefile",
    "personid",
    "accountid",
    *(f.name for f in REPORT_FIELDS),
    "adid",
)
MART_ATTRIBUTES = ("type", "status", "finalurls")

# Source columns of the fact and dimension ``pkey``, in hash order.
FACT_KEY = ("date", *AD_KEY, "device", "adnetworktype")
DIM_KEY = (*AD_KEY, "status")
