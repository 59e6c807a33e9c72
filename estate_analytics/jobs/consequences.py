"""Side effects of bulk listing and sale writes on the price history, bonuses and audit log."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import first_matching_label
from estate_analytics.jobs.bonus_book import rebooking_writes
from estate_analytics.jobs.change_logs import ACTOR, CHANGED_AT, audited
from estate_analytics.operators.feeds import DELETE, INSERT, UPDATE
from estate_analytics.operators.joins import broadcast_if_few_rows, having_keys
from estate_analytics.operators.pricing import build_price_history_entries
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, WriteOperation
from estate_analytics.sources.warehouse import Warehouse


class AuditContext(NamedTuple):
    """The cause, timestamp and actor recorded for a write."""

    cause: str
    at: datetime = CHANGED_AT
    actor: str = ACTOR


def build_side_effect_writes(
    warehouse: Warehouse,
    table: str,
    final_rows: DataFrame,
    affected_ids: DataFrame,
    context: AuditContext,
    scratch: ScratchDir,
) -> list[WriteOperation]:
    """Build the side-effect writes to commit together with a bulk write to ``table``.

    ``final_rows`` holds the new state of ``affected_ids``; ids missing from it count as deleted.
    Each written listing is appended to the price history. Each written or deleted sale is logged
    and adjusts its realtor's bonus. Only the net change per id counts, however often it was written.
    """
    if table not in ("listings", "deals"):
        return []
    ids = broadcast_if_few_rows(affected_ids.select("id").distinct())
    after = final_rows.join(ids, "id", "left_semi")
    if table == "listings":
        return [
            Append(
                "price_history",
                build_price_history_entries(after, context.cause, context.at),
            )
        ]
    before, after = map(
        scratch.keep, (having_keys(warehouse.deals, ids, ["id"]), after)
    )
    audit_write = audited(
        warehouse, _classify_operations(before, after), context.at, context.actor
    )
    return [*rebooking_writes(warehouse, before, after, scratch), audit_write]


def _classify_operations(before: DataFrame, after: DataFrame) -> DataFrame:
    old_ids = before.select("id", F.lit(True).alias("was_there"))
    new_ids = after.select("id", F.lit(True).alias("is_there"))
    op = first_matching_label(
        {INSERT: F.isnull("was_there"), DELETE: F.isnull("is_there")}, UPDATE
    )
    return old_ids.join(new_ids, "id", "full").select(op.alias("op"), "id")
