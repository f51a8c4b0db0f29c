"""Read-only views of the facts, attributions and main report."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.periods import ALL_TIME, Period, lookback_period
from clickledger.operators.cleaning import read_allowed_rows, clean_geo
from clickledger.operators.facts import (
    latest_loads,
    to_adgroup_facts,
    to_geo_facts,
    to_slot_facts,
)
from clickledger.operators.summaries import main_summary
from clickledger.operators.touches import (
    attribute_touches,
    filter_to_payers,
    join_touches_to_payers,
    get_paying_users,
)
from clickledger.operators.values import STANDARD_MODEL, select_model_ltv
from clickledger.operators.visits import attribute_visits
from clickledger.plans.coverage import get_covered_period
from clickledger.schemas import PAID_AT
from clickledger.settings import CURRENT_RULES, SUMMARY_DAYS, BusinessRules
from clickledger.sources.inputs import Inputs
from clickledger.sources.tables import between
from clickledger.sources.warehouse import Warehouse


class Views(Inputs):
    """The input tables and the tables derived from them.

    Tables published in ``warehouse_dir`` are read from there for the days they cover, and reflect
    the rules in effect when they were published. Everything else is computed from the inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        rules: BusinessRules = CURRENT_RULES,
        known_until: date | None = None,
    ):
        super().__init__(spark, data_dir, rules, known_until)
        self._warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None

    def loads(self, stage: str) -> DataFrame:
        """Return all loads of a staging table or the name lookup."""
        return (
            self._warehouse.all_loads(self, stage)
            if self._warehouse
            else self.read(stage)
        )

    def current_rows(self, stage: str, period: Period = ALL_TIME) -> DataFrame:
        """Return the rows of a staging table that have not been superseded by a later load."""
        return latest_loads(self.loads(stage).filter(period.has_day()))

    def adgroup_facts(self, period: Period = ALL_TIME) -> DataFrame:
        """Return current ad-group spend in GBP."""
        if self._is_stored("adgroup_facts"):
            return self._stored("adgroup_facts", period)
        staged_df = self.current_rows("adgroup_stage", period)
        return to_adgroup_facts(staged_df, self.read("fx_rates"), self.rules)

    def slot_facts(self, period: Period = ALL_TIME) -> DataFrame:
        """Return current spend by page slot in GBP."""
        if self._is_stored("slot_facts"):
            return self._stored("slot_facts", period)
        staged_df = self.current_rows("slot_stage", period)
        return to_slot_facts(staged_df, self.read("fx_rates"), self.rules)

    def quality_facts(self, period: Period = ALL_TIME) -> DataFrame:
        """Return current weighted quality scores."""
        if self._is_stored("quality_facts"):
            return self._stored("quality_facts", period)
        return self.current_rows("quality_stage", period)

    def geo_facts(self) -> DataFrame:
        """Return spend by country in GBP."""
        if self._is_stored("geo_facts"):
            return self._stored("geo_facts", ALL_TIME)
        geo_codes_df = self.read("geo_codes")
        staged_df = clean_geo(
            self.exports().lines(["google_geo"]), self.read("ad_accounts"), geo_codes_df
        )
        return to_geo_facts(staged_df, self.read("fx_rates"), geo_codes_df, self.rules)

    def report_rows(self, report: str) -> DataFrame:
        """Return the data rows from all exports of a report, filtered to its allowed accounts."""
        return read_allowed_rows(
            self.exports().lines([report]), self.read("ad_accounts"), report
        )

    def payers(self, paid: Period, model: str = STANDARD_MODEL) -> DataFrame:
        """Return the profile, platform and lifetime value of users who first paid in a period."""
        ltv_df = select_model_ltv(self.read("user_ltv"), model)
        return get_paying_users(
            self.read("user_meta"), self.read("first_visits"), ltv_df, paid
        )

    def touches(self, paid: Period) -> DataFrame:
        """Return the touches of users who first paid in a period."""
        return filter_to_payers(self.read("touches"), self.read("user_meta"), paid)

    def paired_touches(self, paid: Period, strict: bool = False) -> DataFrame:
        """Return the attributable ``touches`` joined to their payers, before the name lookup."""
        return join_touches_to_payers(self.touches(paid), self.payers(paid), strict)

    def visit_attribution(self, paid: Period) -> DataFrame:
        """Return first-visit attribution for users who first paid in a period."""

        def compute_attribution(period: Period) -> DataFrame:
            visits_df = self.read("first_visits")
            elements_df = self.loads("ad_elements")
            return attribute_visits(visits_df, elements_df, period, rules=self.rules)

        return self._completed("attribution_v1", paid, compute_attribution)

    def touch_attribution(self, paid: Period) -> DataFrame:
        """Return touch attribution for users who first paid in a period."""

        def compute_attribution(period: Period) -> DataFrame:
            touches_df = self.touches(period)
            elements_df = self.loads("ad_elements")
            return attribute_touches(touches_df, self.payers(period), elements_df)

        return self._completed("attribution_v2", paid, compute_attribution)

    def main_summary(self, run_date: date) -> DataFrame:
        """Return the main report for the days that a run on ``run_date`` publishes."""
        payment_period = lookback_period(run_date, SUMMARY_DAYS)
        report_period = payment_period.onwards()
        if (
            covered_period := self._held_days("summary_v2")
        ) and covered_period.last == payment_period.last:
            return self._stored("summary_v2", report_period)
        return main_summary(
            self.adgroup_facts(report_period),
            self.touch_attribution(payment_period),
            self.quality_facts(report_period),
            self.slot_facts(report_period),
        )

    def _completed(
        self,
        table_name: str,
        paid: Period,
        compute_attribution: Callable[[Period], DataFrame],
    ) -> DataFrame:
        """Read a period's stored days and compute the rest from the inputs, which must exist."""
        if not (covered_period := self._held_days(table_name)):
            return compute_attribution(paid)
        stored_period = Period(
            max(covered_period.first, paid.first or date.min), covered_period.last
        )
        stored_df = (
            self._stored(table_name, stored_period)
            .filter(paid.has_time(PAID_AT))
            .drop("run_date")
        )
        if paid.is_within(covered_period.first, covered_period.last):
            return stored_df
        return stored_df.unionByName(
            compute_attribution(replace(paid, gap=covered_period))
        )

    def _held_days(self, table_name: str) -> Period | None:
        return (
            get_covered_period(getattr(self._warehouse, table_name))
            if self._warehouse
            else None
        )

    def _is_stored(self, table_name: str) -> bool:
        return bool(
            self._warehouse and getattr(self._warehouse, table_name).published().version
        )

    def _stored(self, table_name: str, period: Period) -> DataFrame:
        partition_filter = between(period.first or date.min, period.last or date.max)
        return getattr(self._warehouse, table_name).read(partition_filter)
