"""Checks of the landed item feed: what changed between its versions, and which rows break the item model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardfolio import rules
from cardfolio.operators import differences, row_model
from cardfolio.plans import items as P
from cardfolio.session import work_dir
from cardfolio.sources.tables import Tables


def item_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Every change in every item that the feed sent again, down to the fields inside its lists."""
    return differences.version_changes(Tables(spark, base).card_feed, "id", "updated_at")


def row_model_report(spark: SparkSession, base: str) -> DataFrame:
    """Current items that break the item model, counted by reason; the rows themselves go into quarantine."""
    model = [row_model.Rule(*rule) for rule in rules.ITEM_MODEL]
    return row_model.quarantine(P.current(spark, base), model, work_dir(spark, "quarantine"))
