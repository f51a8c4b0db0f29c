"""Definitions and locations of the warehouse tables maintained by the daily jobs."""

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickledger import schemas
from clickledger.schemas import (
    DATE,
    INT,
    LONG,
    PAID_AT,
    TEXT,
    TIME,
    extend_schema,
    schema,
)
from clickledger.sources.folders import create_scratch_folder
from clickledger.sources.inputs import Inputs
from clickledger.sources.layouts import LAYOUTS
from clickledger.sources.tables import Progress, Table

EXPORT_FILES = schema(file_id=LONG, report=TEXT, exported_at=TIME)
QUARANTINE = schema(
    file_id=LONG, line_no=LONG, report=TEXT, reason=TEXT, n_fields=INT, line=TEXT
)

_PAYMENT_DAY_PARTITION = ("paid_on", f"CAST({PAID_AT} AS DATE)")
LAYOUT_PARTITION = ("layout", f"IF(report IN {tuple(LAYOUTS)}, report, 'unknown')")


def _with_lineage_fields(fact_schema: StructType) -> StructType:
    """Add load lineage fields, so that stale or duplicate loads can't change stored facts."""
    return extend_schema(fact_schema, loaded_at=TIME, digest=LONG)


class Warehouse:
    """The warehouse tables under one root folder.

    Without a root this is a dry run in a new scratch folder: tables start empty and are deleted
    when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else create_scratch_folder(spark, "warehouse")
        table = self.table

        def staging_table(name: str, table_schema: StructType) -> Table:
            return table(
                name,
                extend_schema(table_schema, staged_by=TEXT),
                "staged_by",
                rebalance=False,
            )

        def fact_table(name: str, table_schema: StructType) -> Table:
            return table(
                name, _with_lineage_fields(table_schema), "day", rebalance=False
            )

        self.export_files = table(
            "export_files", EXPORT_FILES, "report", rebalance=False
        )
        self.quarantine = table("quarantine", QUARANTINE, *LAYOUT_PARTITION)

        self.adgroup_stage = staging_table("adgroup_stage", schemas.ADGROUP_STAGE)
        self.slot_stage = staging_table("slot_stage", schemas.SLOT_STAGE)
        self.quality_stage = staging_table("quality_stage", schemas.QUALITY_STAGE)
        self.geo_stage = staging_table("geo_stage", schemas.GEO_STAGE)
        self.ad_elements = staging_table("ad_elements", schemas.AD_ELEMENTS)
        self.elements = table("elements", schemas.ELEMENTS)

        self.adgroup_facts = fact_table("adgroup_facts", schemas.ADGROUP_FACTS)
        self.slot_facts = fact_table("slot_facts", schemas.SLOT_FACTS)
        self.quality_facts = fact_table("quality_facts", schemas.QUALITY_FACTS)
        self.geo_facts = table("geo_facts", schemas.GEO_FACTS, "month", rebalance=False)

        visit_schema = schemas.VISIT_ATTRIBUTION
        touch_schema = extend_schema(schemas.TOUCH_ATTRIBUTION, run_date=DATE)
        self.attribution_v1 = table(
            "attribution_v1", visit_schema, *_PAYMENT_DAY_PARTITION
        )
        self.attribution_v2 = table(
            "attribution_v2", touch_schema, *_PAYMENT_DAY_PARTITION, rebalance=False
        )

        self.summary_v1 = table(
            "summary_v1", schemas.VISIT_SUMMARY, "day", rebalance=False
        )
        self.summary_v2 = table(
            "summary_v2", schemas.MAIN_SUMMARY, "day", rebalance=False
        )
        self.campaign_ltv = table("campaign_ltv", schemas.VALUE_REPORT)

    def all_loads(self, inputs: Inputs, stage_name: str) -> DataFrame:
        """Return the union of a staging table's data-folder loads and ingested loads."""
        table = getattr(self, stage_name)
        if not table.folders():
            return inputs.read(stage_name)
        ingested_df = table.read().drop("staged_by")
        return (
            inputs.read(stage_name).unionByName(ingested_df)
            if inputs.has(stage_name)
            else ingested_df
        )

    def new_loads(
        self, inputs: Inputs, stage_name: str, consumer: Table
    ) -> tuple[DataFrame | None, Progress]:
        """Return the part of ``all_loads`` that ``consumer`` hasn't processed, and its new progress."""
        table = getattr(self, stage_name)
        progress = consumer.published().progress
        ingested_version = table.published().version
        dfs = []
        checkpoints = {}
        if inputs.has(stage_name) or not ingested_version:
            dfs, checkpoints = inputs.unread(stage_name, progress.get("files", {}))
        if table.folders(after_version=progress.get("ingested", 0)):
            dfs.append(
                table.read(after_version=progress.get("ingested", 0)).drop("staged_by")
            )
        new_loads_df = reduce(DataFrame.unionByName, dfs) if dfs else None
        return new_loads_df, {"files": checkpoints, "ingested": ingested_version}

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, table_schema: StructType, *partitioning: str, **options: Any
    ) -> Table:
        """Define a ``Table`` under the warehouse root. It is created on first write."""
        return Table(
            self.spark, self.path(name), table_schema, *partitioning, **options
        )
