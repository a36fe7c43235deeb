"""The landing zone: a folder of TSV records per entity, and a quarantine table."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.keys import hash_identifier
from siltworks.functions.text import last_segment, empty_to_null
from siltworks.operators.joins import join_on, union_all
from siltworks.plans.defaults import LOOKBACK_DAYS
from siltworks.plans.landing import records
from siltworks.plans.landing.lines import LandedLines, line_digest
from siltworks.plans.landing.pages import (
    get_successful_pages,
    assign_slices,
    get_latest_pages,
)
from siltworks.plans.landing.platforms import PROFESSIONAL, Entity, Platform
from siltworks.plans.landing.records import ACCOUNT_KEY, ENVELOPE_COLUMNS
from siltworks.plans.landing.responses import (
    RECENCY_COLUMNS,
    materialize_classified,
    is_successful,
    with_content,
)
from siltworks.scratch import with_size_statistics, spool
from siltworks.session import run_concurrently
from siltworks.sources.layouts import by_day, partition_by_month
from siltworks.sources.tables import PartitionedTable
from siltworks.sources.tsv import to_tsv_line, parse_tsv_lines

_FAILED_REQUEST_COLUMNS = (
    "person_id",
    "account_id",
    "entity",
    "run_day",
    "report_day",
    "page_token",
)
_OWNER_DAY_KEY = ("day", "owner")
_LINE_SLICE_KEY = ("entity", *_OWNER_DAY_KEY)


class LandingZone:
    """One platform's landed data under ``root``. The plaintext user id is never written.

    The ``pages`` table is a manifest with one row per landed page: its response and a digest of
    each of its lines. It traces lines to their source page and prevents an older response from
    overwriting a newer one. It is written last, so an interrupted run is recovered by rerunning it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        platform: Platform = PROFESSIONAL,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        self.spark, self.root = spark, root
        self.platform = platform
        self.lookback_days = lookback_days
        self.quarantine = PartitionedTable(
            spark, f"{root}/quarantine", by_day("run_day")
        )
        self.pages = PartitionedTable(
            spark, f"{root}/pages", partition_by_month("day", "entity")
        )

    def lines(self, entity: Entity) -> LandedLines:
        """Return the table of landed lines for an entity."""
        return LandedLines(self.spark, self.root, entity)

    def read(self) -> DataFrame:
        """Read all landed lines, each with its folder and landing key."""

        def read_entity(entity: Entity) -> DataFrame:
            lines_df = self.lines(entity).read()
            if entity.is_paged:
                lines_df = self._traced(entity).select("day", "value", "page_num")
            return records.to_landing_rows(
                parse_tsv_lines(lines_df, ENVELOPE_COLUMNS), entity
            )

        return union_all(map(read_entity, self.platform.entities))

    def records(self, entity: Entity) -> DataFrame:
        """Read an entity's landed lines with their page's exact ids and URL, preserving tabs."""
        payload = empty_to_null(last_segment("value", "\t"))
        lines_df = self._traced(entity).withColumn("json_payload", payload)
        return records.to_landing_rows(records.with_ids(lines_df, entity), entity)

    def set_aside_failures(self, classified_df: DataFrame) -> None:
        """Upsert failed responses into the quarantine table, with their outcome as ``reason``."""
        failures_df = classified_df.filter(~is_successful()).select(
            *RECENCY_COLUMNS,
            hash_identifier("user_id").alias("user_hash"),
            *_FAILED_REQUEST_COLUMNS,
            "url",
            "body",
            F.col("outcome").alias("reason"),
        )
        self.quarantine.upsert(failures_df, ["run_day", *RECENCY_COLUMNS])

    def land(self, responses_df: DataFrame) -> None:
        """Land complete runs: each login's accounts, then all entities of the listed accounts.

        Failed responses are quarantined without changing landed data or blocking other responses.
        """
        classified_df = materialize_classified(responses_df)
        entities = self.platform.entities
        pages_df = spool(
            get_successful_pages(
                classified_df, self.platform, entities, self.lookback_days
            )
        )
        page_content_df = with_content(pages_df, classified_df)
        accounts_df = records.discover_accounts(page_content_df, self.platform.accounts)
        is_accounts_listing = F.col("entity") == self.platform.accounts.name
        per_account_pages_df = join_on(
            pages_df.filter(~is_accounts_listing),
            accounts_df,
            accounts_df.columns,
            "semi",
        )
        self._land(
            entities,
            pages_df.filter(is_accounts_listing).union(per_account_pages_df),
            classified_df,
        )

    def land_entity(self, entity: Entity, responses_df: DataFrame) -> None:
        """Land one entity as :meth:`land` does, whether or not its accounts are listed."""
        classified_df = materialize_classified(
            responses_df.filter(F.col("entity") == entity.name)
        )
        pages_df = get_successful_pages(
            classified_df, self.platform, (entity,), self.lookback_days
        )
        self._land((entity,), pages_df, classified_df)

    def _land(
        self,
        entities: tuple[Entity, ...],
        pages_df: DataFrame,
        classified_df: DataFrame,
    ) -> None:
        are_paged = any(entity.is_paged for entity in entities)
        latest_pages_df = self._winners(
            spool(assign_slices(pages_df, self.platform)), are_paged
        )
        new_pages_df = with_content(
            latest_pages_df.filter("NOT is_held").drop("url", "digests"), classified_df
        )
        changed_slices_df = latest_pages_df.filter("NOT is_held").select(
            *_LINE_SLICE_KEY
        )
        retained_pages_df = spool(
            join_on(
                latest_pages_df.filter("is_held"),
                changed_slices_df,
                _LINE_SLICE_KEY,
                "semi",
            )
        )
        new_lines_df = spool(_pages_to_lines(new_pages_df, entities))

        write_tasks = [
            partial(
                self._write_lines, e, changed_slices_df, new_lines_df, retained_pages_df
            )
            for e in entities
        ]
        run_concurrently(
            self.spark, partial(self.set_aside_failures, classified_df), *write_tasks
        )

        lines_by_page = new_lines_df.groupBy("response_id")
        digests_df = lines_by_page.agg(F.collect_list(line_digest()).alias("digests"))
        landed_pages_df = new_pages_df.join(digests_df, "response_id", "left").select(
            *latest_pages_df.columns
        )
        manifest_df = landed_pages_df.union(retained_pages_df).drop("is_held")
        if self.pages.exists():
            self.pages.merge(changed_slices_df, _LINE_SLICE_KEY, lambda _: manifest_df)
        else:
            self.pages.replace(manifest_df)

    def _winners(self, incoming_df: DataFrame, are_paged: bool) -> DataFrame:
        """Return the latest pages, existing or incoming, for the slices in ``incoming_df``."""
        self.pages.finish_stopped_write()
        null_columns = {
            "url": F.lit(None).cast("string"),
            "digests": F.lit(None).cast("array<long>"),
        }
        candidates_df = incoming_df.withColumns(
            null_columns | {"is_held": F.lit(False)}
        )
        if self.pages.exists():
            manifest_df = self.pages.read(self.pages.partitions_of(incoming_df))
            existing_df = join_on(
                manifest_df,
                with_size_statistics(incoming_df.select(*_LINE_SLICE_KEY)),
                _LINE_SLICE_KEY,
                "semi",
            )
            candidates_df = candidates_df.unionByName(
                existing_df.withColumn("is_held", F.lit(True))
            )
        return spool(get_latest_pages(candidates_df, are_paged=are_paged))

    def _write_lines(
        self,
        entity: Entity,
        changed_slices_df: DataFrame,
        new_lines_df: DataFrame,
        retained_pages_df: DataFrame,
    ) -> None:
        """Overwrite each changed slice with the lines of its new and retained pages."""
        matches_entity = F.col("entity") == entity.name
        lines_table = self.lines(entity)
        incoming_df = new_lines_df.filter(matches_entity).select(
            *_OWNER_DAY_KEY, "value"
        )
        retained_digests_df = retained_pages_df.filter(matches_entity).select(
            *_OWNER_DAY_KEY, F.explode("digests").alias("digest")
        )

        def with_retained_lines(existing_df: DataFrame) -> DataFrame:
            if retained_digests_df.isEmpty():
                return incoming_df
            retained_lines_df = join_on(
                retained_digests_df,
                existing_df.distinct().select("*", line_digest()),
                retained_digests_df.columns,
            )
            return incoming_df.unionByName(retained_lines_df.drop("digest"))

        if lines_table.exists():
            lines_table.merge(
                changed_slices_df.filter(matches_entity),
                _OWNER_DAY_KEY,
                with_retained_lines,
            )
        else:
            lines_table.replace(incoming_df)

    def _traced(self, entity: Entity) -> DataFrame:
        """Read every line in the entity's folder with its source page's number, ids and URL."""
        line_key = [*_OWNER_DAY_KEY, "digest"]
        page_metadata = F.struct("page_num", *ACCOUNT_KEY, "url")
        entity_pages_df = self.pages.read().filter(F.col("entity") == entity.name)
        pages_by_line = entity_pages_df.withColumn(
            "digest", F.explode("digests")
        ).groupBy(*line_key)
        lines_df = self.lines(entity).read().select("*", line_digest())
        line_counts_df = lines_df.groupBy(*line_key).agg(
            F.min("value").alias("value"), F.count("*").alias("rows")
        )
        lineage_df = line_counts_df.join(
            pages_by_line.agg(F.collect_list(page_metadata).alias("pages")),
            line_key,
            "left",
        )
        occurrence_indices = F.sequence(F.lit(0), F.col("rows").cast("int") - 1)
        source_pages = F.transform(
            occurrence_indices, lambda index: F.get("pages", index)
        )
        return lineage_df.select("day", "value", F.inline(source_pages))


def _pages_to_lines(pages_df: DataFrame, entities: tuple[Entity, ...]) -> DataFrame:
    """Convert pages to TSV lines. Entities with the same parsing config share one pass."""
    entities_by_config = defaultdict(list)
    for entity in entities:
        parse_config = (
            entity.id_path,
            entity.filter_path,
            entity.wanted,
            entity.lists_accounts,
        )
        entities_by_config[parse_config].append(entity)
    records_df = union_all(
        records.to_records(
            pages_df.filter(F.col("entity").isin([e.name for e in group])), group[0]
        )
        for group in entities_by_config.values()
    )
    return records_df.select(
        *_LINE_SLICE_KEY, "response_id", to_tsv_line(ENVELOPE_COLUMNS)
    )
