"""Feed definitions and exactly-once staging of their export files.

New files are first recorded in the ``export_files`` manifest. The quarantine and staging tables
process the files added since their checkpointed manifest version, and commit the new checkpoint
together with their rows. The cleaned CSV reports consume the staging tables in the same way.
Rerunning an interrupted job is safe: it is a no-op for tables that are already up to date.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger import schemas
from clickledger.functions.periods import Period, is_in_export_window, to_day
from clickledger.operators import cleaning
from clickledger.operators.grouping import union_all
from clickledger.operators.joins import join_lookup
from clickledger.session import run_concurrently
from clickledger.settings import (
    APP_BACKFILL_FIRST_DAY,
    APP_BACKFILL_LAST_DAY,
    RESTATEMENT_DAYS,
)
from clickledger.sources.exports import Exports, ReportFilter
from clickledger.sources.formats import GZIPPED_CSV
from clickledger.sources.inputs import Inputs
from clickledger.sources.tables import Table, partitions_in
from clickledger.sources.warehouse import Warehouse

LineTransform = Callable[[DataFrame], DataFrame]

APP_BACKFILL = Period(APP_BACKFILL_FIRST_DAY, APP_BACKFILL_LAST_DAY)


@dataclass(frozen=True)
class Feed:
    """A transformation from raw ``report`` lines to rows with schema ``columns`` in table ``target``.

    ``ages`` lists the days to load from each file, as offsets before its export date; ``None``
    selects every row that ``clean`` returns. Progress is checkpointed per name and age, so feeds
    that share a name but load different windows of the same files never duplicate or skip rows.
    """

    name: str
    report: str
    target: str
    columns: StructType
    clean: LineTransform
    ages: Sequence[int | None] = (None,)

    def rows(self, lines: DataFrame) -> DataFrame:
        """Clean the given report lines and filter them to this feed's ``ages``."""
        age = F.datediff(to_day("loaded_at"), "day")
        cleaned = self.clean(lines)
        return cleaned if None in self.ages else cleaned.filter(age.isin(*self.ages))

    def progress_keys(self) -> dict[int | None, str]:
        """Map each age to its checkpoint key in the staging table's progress metadata."""
        return {
            age: f"{self.name}, day {age}" if age else self.name for age in self.ages
        }


class FeedRegistry:
    """Builds the feeds for a data directory."""

    def __init__(self, inputs: Inputs):
        self._inputs = inputs
        self._accounts = inputs.read("ad_accounts")

    def google_adgroups(self, days: int) -> Feed:
        """Return the Google ad-group spend feed for the ``days`` days before each export."""
        clean = self._for(
            cleaning.clean_google_adgroups, days=is_in_export_window(days)
        )
        feed = self._spend("google_adgroups", "google_adgroup", clean)
        return replace(feed, ages=range(1, days + 1))

    def app_campaigns(self, days: int) -> Feed:
        """Return the app-campaign spend feed for the ``days`` days before each export."""
        feed = self._app_spend("app_campaigns", is_in_export_window(days))
        return replace(feed, ages=range(1, days + 1))

    def app_backfill(self, days: Period = APP_BACKFILL) -> Feed:
        """Return the app-campaign spend feed for a fixed period, from any exports that cover it."""
        return self._app_spend(
            f"app_campaigns_{days.first}_{days.last}", days.has_day()
        )

    def google_week(self) -> list[Feed]:
        """Return the Google ad-group and app-campaign spend feeds for the restatement window."""
        return [
            self.google_adgroups(RESTATEMENT_DAYS),
            self.app_campaigns(RESTATEMENT_DAYS),
        ]

    def bing_adgroups(self) -> Feed:
        """Return the Bing ad-group spend feed for the day before each export."""
        clean = self._for(cleaning.clean_bing_adgroups, days=is_in_export_window(1))
        return self._spend("bing_adgroups", "bing_adgroup", clean)

    def keyword_quality(self) -> Feed:
        """Return the weighted quality score feed for the restatement window."""
        clean = self._for(
            cleaning.rollup_keywords, days=is_in_export_window(RESTATEMENT_DAYS)
        )
        return Feed(
            "quality", "google_keyword", "quality_stage", schemas.QUALITY_STAGE, clean
        )

    def slots(self) -> Feed:
        """Return the feed of spend by page slot for the restatement window."""
        clean = self._for(
            cleaning.rollup_slots, days=is_in_export_window(RESTATEMENT_DAYS)
        )
        return Feed("slots", "google_slot", "slot_stage", schemas.SLOT_STAGE, clean)

    def geo(self, strict: bool = False) -> Feed:
        """Return the feed of spend by country. With ``strict``, an unknown country id fails the load."""
        geo_codes = self._inputs.read("geo_codes")
        clean = self._for(cleaning.clean_geo, geo_codes=geo_codes, strict=strict)
        return Feed("geo", "google_geo", "geo_stage", schemas.GEO_STAGE, clean)

    def google_elements(self) -> Feed:
        """Return the feed of Google ad names and ids."""
        clean = self._for(cleaning.clean_google_elements)
        return Feed(
            "google_elements", "google_ads", "ad_elements", schemas.AD_ELEMENTS, clean
        )

    def bing_elements(self) -> Feed:
        """Return the feed of Bing ad names and ids."""
        clean = self._for(cleaning.clean_bing_elements)
        return Feed(
            "bing_elements", "bing_ads", "ad_elements", schemas.AD_ELEMENTS, clean
        )

    def app_elements(self) -> Feed:
        """Return the feed of app-campaign names and ids."""
        clean = self._for(cleaning.clean_app_elements)
        return Feed(
            "app_elements", "google_apps", "ad_elements", schemas.APP_ELEMENTS, clean
        )

    def _for(self, clean: Callable[..., DataFrame], **options: object) -> LineTransform:
        return partial(clean, accounts=self._accounts, **options)

    def _app_spend(self, name: str, days: Column) -> Feed:
        clean = self._for(cleaning.clean_app_campaigns, days=days)
        return self._spend(name, "google_campaign", clean)

    @staticmethod
    def _spend(name: str, report: str, clean: LineTransform) -> Feed:
        return Feed(name, report, "adgroup_stage", schemas.ADGROUP_REPORT, clean)


def get_cleaned_report_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table of the feed's cleaned rows: gzipped CSV with a header, one directory per run."""
    return warehouse.table(
        f"cleaned/{feed.name}", feed.columns, file_format=GZIPPED_CSV
    )


def stage_feeds(inputs: Inputs, warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    """Clean and stage the files that the feeds haven't loaded yet, quarantining invalid lines."""
    exports = inputs.exports()
    manifest = warehouse.export_files
    reports = sorted({feed.report for feed in feeds})
    registered_files = manifest.read(partitions_in(reports))
    manifest.append(
        exports.files(reports).join(registered_files, ["file_id", "report"], "anti")
    )

    feeds_by_target = defaultdict(list)
    for feed in feeds:
        feeds_by_target[feed.target].append(feed)
    run_concurrently(
        inputs.spark,
        partial(_quarantine_invalid_lines, exports, warehouse, reports),
        *(
            partial(_stage, exports, warehouse, group)
            for group in feeds_by_target.values()
        ),
    )


def _read_unprocessed_lines(
    read_lines: Callable[[ReportFilter, Period], DataFrame],
    manifest: Table,
    checkpoints: dict[str, int],
) -> DataFrame | None:
    """Read the lines of files added since each report's checkpoint; return ``None`` if there are no new files."""
    new_files_by_report = {
        report: manifest.read(partitions_in([report]), version)
        for report, version in checkpoints.items()
        if manifest.folders(partitions_in([report]), version)
    }
    if not new_files_by_report:
        return None
    new_files = union_all(new_files_by_report.values())
    # A lower bound on the export time prunes previously loaded files from the scan.
    min_export_day = (
        new_files.agg(F.min(to_day("exported_at"))).first()[0]
        if any(checkpoints.values())
        else None
    )
    lines = read_lines(list(new_files_by_report), Period(first=min_export_day))
    return join_lookup(
        lines, new_files.select("file_id", "report"), ["file_id", "report"], "semi"
    )


def _quarantine_invalid_lines(
    exports: Exports, warehouse: Warehouse, reports: Sequence[str]
) -> None:
    manifest = warehouse.export_files
    progress = warehouse.quarantine.published().progress
    checkpoints = {report: progress.get(report, 0) for report in reports}
    invalid_lines = _read_unprocessed_lines(exports.faults, manifest, checkpoints)
    if invalid_lines is not None:
        manifest_version = manifest.published().version
        warehouse.quarantine.append(
            invalid_lines, dict.fromkeys(reports, manifest_version)
        )


def _stage(exports: Exports, warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    """Append the feeds' new rows to their shared staging table in one write, then copy them to CSV."""
    manifest = warehouse.export_files
    staging_table = getattr(warehouse, feeds[0].target)
    progress = staging_table.published().progress
    batches = []
    for feed in feeds:
        ages_by_version = defaultdict(list)
        for age, key in feed.progress_keys().items():
            ages_by_version[progress.get(key, 0)].append(age)
        for version, ages in ages_by_version.items():
            lines = _read_unprocessed_lines(
                exports.lines, manifest, {feed.report: version}
            )
            if lines is not None:
                rows = replace(feed, ages=ages).rows(lines)
                batches.append(rows.withColumn("staged_by", F.lit(feed.name)))
    if batches:
        checkpoint_keys = [
            key for feed in feeds for key in feed.progress_keys().values()
        ]
        staging_table.append(
            union_all(batches),
            dict.fromkeys(checkpoint_keys, manifest.published().version),
        )

    def copy_to_csv(feed: Feed) -> None:
        csv_table = get_cleaned_report_table(warehouse, feed)
        feed_partition = partitions_in([feed.name])
        checkpoint = csv_table.published().progress.get("stage", 0)
        if staging_table.folders(feed_partition, checkpoint):
            csv_table.append(
                staging_table.read(feed_partition, checkpoint),
                {"stage": staging_table.published().version},
            )

    run_concurrently(warehouse.spark, *(partial(copy_to_csv, feed) for feed in feeds))
