"""Entity definitions, API endpoints and landing folders for each ad platform."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTING, REPORT = "dims", "facts"
PAGE_SIZE = 100


@dataclass(frozen=True)
class Entity:
    """A listing or daily report endpoint, paginated unless ``is_paged`` is false.

    ``url`` may contain the placeholders ``{account}``, ``{day}``, ``{y}``, ``{m}`` and ``{d}``.
    ``id_path`` is the JSON path to an element's id. If ``wanted`` is set, only elements with one
    of those values at ``filter_path`` are landed. ``noun`` overrides ``name`` as the folder name.
    """

    name: str
    kind: str
    url: str
    id_path: str = "id"
    filter_path: str | None = None
    wanted: tuple[str, ...] = ()
    noun: str | None = None
    is_paged: bool = True

    @property
    def folder(self) -> str:
        return f"{self.kind}/{self.noun or self.name}"

    @property
    def is_listing(self) -> bool:
        return self.kind == LISTING

    @property
    def lists_accounts(self) -> bool:
        return self.name == "accounts"


@dataclass(frozen=True)
class Platform:
    """An ad platform's per-login ``accounts`` listing and the entities fetched for each account."""

    name: str
    accounts: Entity
    per_account: tuple[Entity, ...]

    @property
    def entities(self) -> tuple[Entity, ...]:
        return (self.accounts, *self.per_account)

    def entity(self, name: str) -> Entity:
        """Return the entity with the given name, or raise ``ValueError`` if it is not enabled."""
        for entity in self.entities:
            if entity.name == name:
                return entity
        raise ValueError(f"the {self.name} platform has no enabled entity {name}")

    def is_report(self) -> Column:
        """Return a predicate for rows whose ``entity`` is one of the platform's daily reports."""
        report_names = [
            entity.name for entity in self.per_account if not entity.is_listing
        ]
        return F.col("entity").isin(report_names)

    def is_paged(self) -> Column:
        """Return a predicate for rows whose ``entity`` is paginated."""
        unpaged_names = [entity.name for entity in self.entities if not entity.is_paged]
        return ~F.col("entity").isin(unpaged_names)


API_ROOT = "https://api.ads.example/rest"

# Account types, states and report fields requested from the professional platform.
ACCOUNT_TYPES = ("BUSINESS", "ENTERPRISE")
GROUP_STATES = (
    "ACTIVE",
    "ARCHIVED",
    "CANCELED",
    "DRAFT",
    "PAUSED",
    "PENDING_DELETION",
    "REMOVED",
)
CAMPAIGN_STATES = (*GROUP_STATES, "COMPLETED")
REPORT_FIELDS = (
    "dateRange",
    "impressions",
    "clicks",
    "landingPageClicks",
    "companyPageClicks",
    "totalEngagements",
    "costInUsd",
    "externalWebsiteConversions",
    "externalWebsitePostClickConversions",
    "externalWebsitePostViewConversions",
    "oneClickLeads",
    "pivot",
    "pivotValue",
)


def _build_search_entity(
    name: str, resource: str, filter_path: str, allowed_values: tuple[str, ...]
) -> Entity:
    """Build a listing filtered to ``allowed_values`` in the API request and again on landing."""
    search_param = f"search=({filter_path}:(values:List({','.join(allowed_values)})))"
    url = f"{API_ROOT}/{resource}?pageSize={PAGE_SIZE}&q=search&{search_param}&sortOrder=DESCENDING"
    return Entity(name, LISTING, url, filter_path=filter_path, wanted=allowed_values)


ACCOUNTS = _build_search_entity("accounts", "adAccounts", "type", ACCOUNT_TYPES)
CAMPAIGN_GROUPS = _build_search_entity(
    "campaigngroups", "adAccounts/{account}/adCampaignGroups", "status", GROUP_STATES
)
CAMPAIGNS = _build_search_entity(
    "campaigns", "adAccounts/{account}/adCampaigns", "status", CAMPAIGN_STATES
)
CREATIVES = Entity(
    "creatives",
    LISTING,
    f"{API_ROOT}/adAccounts/{{account}}/creatives?pageSize={PAGE_SIZE}"
    "&campaigns=List()&q=criteria&sortOrder=DESCENDING",
)
CREATIVE_PERFORMANCE = Entity(
    "creativeperformance",
    REPORT,
    f"{API_ROOT}/adAnalytics?q=analytics"
    "&dateRange.start.year={y}&dateRange.start.month={m}&dateRange.start.day={d}"
    "&dateRange.end.year={y}&dateRange.end.month={m}&dateRange.end.day={d}"
    "&timeGranularity=DAILY&accounts=urn%3Ali%3AsponsoredAccount%3A{account}"
    f"&pivot=CREATIVE&fields={','.join(REPORT_FIELDS)}",
    id_path="pivotValue",
    noun="creatives",
    is_paged=False,
)

PROFESSIONAL = Platform(
    "professional",
    ACCOUNTS,
    (CAMPAIGN_GROUPS, CAMPAIGNS, CREATIVES, CREATIVE_PERFORMANCE),
)


def build_platform_from_catalogue(catalogue_df: DataFrame, name: str) -> Platform:
    """Build a platform from the entities enabled for it in the catalogue.

    Entities not defined in this module get a relative resource name as their URL, which the
    caller's client resolves to an API call. The catalogue is a small configuration table with one
    row per entity type, so it is collected to the driver.
    """
    known_entities = PROFESSIONAL.entities if name == PROFESSIONAL.name else ()
    entities_by_key = {(entity.name, entity.kind): entity for entity in known_entities}

    def resolve_entity(entity_name: str, kind: str, resource: str) -> Entity:
        url = f"{name}/{resource}" + ("?day={day}" if kind == REPORT else "")
        return entities_by_key.get((entity_name, kind), Entity(entity_name, kind, url))

    enabled_df = catalogue_df.filter((F.col("platform") == name) & F.col("enabled"))
    per_account = tuple(
        resolve_entity(entity_name, kind, f"accounts/{{account}}/{entity_name}")
        for entity_name, kind in sorted(enabled_df.select("entity", "kind").collect())
    )
    return Platform(name, resolve_entity("accounts", LISTING, "accounts"), per_account)
