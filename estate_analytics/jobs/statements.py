"""Run scripts of inserts, updates and deletes across tables as one atomic transaction.

Every statement enforces the key and row constraints in ``operators.constraints``, and optionally
the business rules in ``operators.write_rules``. Conditions and values are columns or SQL
expressions.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from estate_analytics.jobs.consequences import AuditContext, build_side_effect_writes
from estate_analytics.operators import constraints
from estate_analytics.operators.constraints import (
    APPLIED,
    StatementResult,
    UnknownColumnError,
)
from estate_analytics.operators.dependents import cascade
from estate_analytics.operators.mutations import Expression, as_column, row_id
from estate_analytics.operators.write_rules import (
    apply_insert_rules,
    apply_update_rules,
)
from estate_analytics.sources.schemas import LONG, TEXT, build_schema
from estate_analytics.sources.scratch import ScratchDir
from estate_analytics.sources.snapshots import Append, WriteOperation, empty_table
from estate_analytics.sources.tables import Tables, YearRange
from estate_analytics.sources.warehouse import Warehouse

VERDICT_SCHEMA = build_schema(
    statement=IntegerType(), table_name=TEXT, row_id=LONG, verdict=TEXT
)

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


class _StagedTables(Tables):
    """A view of the tables that includes the script's uncommitted changes."""

    def __init__(self, warehouse: Warehouse, scratch: ScratchDir, rules: bool):
        self.warehouse = warehouse
        self.keep = scratch.keep
        self.scratch = scratch
        self.rules = rules
        self._outcomes: dict[str, list[StatementResult]] = {}
        self._rewritten: set[str] = set()

    def __contains__(self, name: str) -> bool:
        return name in self.warehouse

    def _read(self, name: str, years: YearRange) -> DataFrame:
        if name in self._outcomes:
            return self._outcomes[name][-1].table()
        return self.warehouse.table(name, years)

    def take(self, name: str, result: StatementResult, only_adds: bool) -> None:
        if not only_adds:
            self._rewritten.add(name)
        self._outcomes.setdefault(name, []).append(result)

    def write_of(self, name: str) -> WriteOperation:
        """Combine all staged changes to a table into a single write."""
        if name in self._rewritten:
            return self.warehouse.rewrite(name, self.table(name), self._touched(name))
        inserted = [result.written for result in self._outcomes[name]]
        return Append(name, reduce(_union_by_name, inserted, self.table(name).limit(0)))

    def writes(self, effects: AuditContext | None) -> list[WriteOperation]:
        """Return the writes for all staged tables, plus side effects if ``effects`` is given."""
        writes = list(map(self.write_of, self._outcomes))
        for name in self._outcomes if effects else ():
            current_rows = self.table(name)
            affected_rows = self._touched(name)
            writes += build_side_effect_writes(
                self.warehouse, name, current_rows, affected_rows, effects, self.scratch
            )
        return writes

    def set_statuses(self, sales: DataFrame, for_sale: bool) -> None:
        """Mark the listings in ``sales`` as for sale or sold, skipping those already so marked."""
        affected_listings = sales.select(
            F.col("object_id").alias("id"), F.lit(True).alias("_moved")
        ).distinct()
        needs_update = F.col("_moved") & ~F.col("status").eqNullSafe(for_sale)
        update = Update(
            "listings",
            needs_update,
            {"status": F.lit(for_sale)},
            self.keep(affected_listings),
        )
        self.take("listings", update.apply(self)["listings"], only_adds=False)

    def _touched(self, name: str) -> DataFrame:
        return reduce(
            _union_by_name,
            [result.screened().accepted for result in self._outcomes[name]],
        )


class Insert(NamedTuple):
    """Insert rows in ``order``. Missing columns are null, except ``id``, which auto-increments."""

    table: str
    rows: DataFrame
    order: Sequence[str] = ()

    def apply(self, staged: _StagedTables) -> dict[str, StatementResult]:
        result = constraints.checked_insert(
            staged, self.table, self.rows, staged.keep, self.order
        )
        if staged.rules:
            result = apply_insert_rules(
                staged, self.table, result, self.order, staged.scratch
            )
        stored, written, validated = result
        if "id" in stored.columns and "id" not in written.columns:
            sort_columns = self.order or written.columns
            written = staged.warehouse.with_new_ids(
                self.table, written, sort_columns, stored
            )
            applied = written.withColumn("verdict", F.lit(APPLIED))
            validated = applied.unionByName(
                result.screened().rejected, allowMissingColumns=True
            )
        sort_only_columns = set(self.order) - set(stored.columns)
        return {
            self.table: StatementResult(
                stored,
                written.drop(*sort_only_columns),
                validated.drop(*sort_only_columns),
            )
        }


class Update(NamedTuple):
    """Update the rows matching a condition. See ``checked_update`` for the options."""

    table: str
    condition: Expression
    assignments: Mapping[str, Expression]
    using: DataFrame | None = None
    adds_columns: bool = False
    recheck: bool = True

    def apply(self, staged: _StagedTables) -> dict[str, StatementResult]:
        result = constraints.checked_update(staged, keep=staged.keep, **self._asdict())
        if staged.rules:
            result = apply_update_rules(staged, self.table, result, staged.keep)
        return {self.table: result}


class Delete(NamedTuple):
    """Delete the rows matching a condition, or all rows by default.

    Rows referenced by a foreign key are retained unless ``cascade`` is set, which also deletes
    their dependent rows.
    """

    table: str
    condition: Expression = "true"
    cascade: bool = False

    def apply(self, staged: _StagedTables) -> dict[str, StatementResult]:
        if not self.cascade:
            result = constraints.checked_delete(
                staged, self.table, self.condition, staged.keep
            )
            return {self.table: result}
        deletions = cascade(
            staged, {self.table: as_column(self.condition)}, staged.keep
        )
        verdict = F.lit(APPLIED).alias("verdict")
        return {
            name: StatementResult(
                remaining,
                remaining.limit(0),
                deleted.select(*remaining.columns, verdict),
            )
            for name, (remaining, deleted) in deletions.items()
        }


Statement = Insert | Update | Delete


def run_statements(
    warehouse: Warehouse,
    script: Iterable[Statement | Callable[[Tables], Statement]],
    *,
    name: str | None = None,
    strict: bool = False,
    effects: AuditContext | None = None,
    rules: bool = False,
) -> DataFrame:
    """Run statements in order, each seeing earlier changes. Each table is written only once.

    Pass a statement that reads other tables as a function of the staged tables. Rejected rows are
    quarantined in ``refused_<table>``; with ``strict``, any rejection aborts the commit. A script
    with a ``name`` is idempotent: it is applied only once per target.

    With ``effects``, inserting a sale marks its listing as sold and deleting one marks it as for
    sale. Later statements see these statuses, and the script's side effects (see
    ``build_side_effect_writes``) are committed with it.

    With ``rules``, sales, rooms and new realtors must also pass the business rules. Statuses are
    then updated even without ``effects``, because the resale rule depends on them.

    Returns row counts per verdict, grouped by ``statement`` (1-based), ``table_name`` and
    ``row_id``.
    """
    name = name or uuid.uuid4().hex
    run_key = f"script {name}"
    if run_key in warehouse.folder.marks:
        return warehouse.folder.read_appended("script_verdicts", run_key)
    verdicts = empty_table(warehouse.folder.spark, VERDICT_SCHEMA)
    quarantine_writes = []
    with ScratchDir(warehouse.folder.spark) as scratch:
        staged = _StagedTables(warehouse, scratch, rules)
        for statement_number, step in enumerate(script, start=1):
            statement = step(staged) if callable(step) else step
            for table, result in _apply_statement(statement, staged).items():
                rejected = result.screened().checked(strict).rejected
                lineage_columns = {
                    "script": F.lit(name),
                    "statement": F.lit(statement_number),
                }
                quarantine_writes.append(
                    Append(f"refused_{table}", rejected.withColumns(lineage_columns))
                )
                key_columns = (
                    F.lit(statement_number),
                    F.lit(table),
                    row_id(result.judged),
                )
                verdicts = verdicts.union(result.judged.select(*key_columns, "verdict"))
                staged.take(table, result, only_adds=isinstance(statement, Insert))
                if (
                    (effects or rules)
                    and table == "deals"
                    and not isinstance(statement, Update)
                ):
                    staged.set_statuses(
                        result.screened().accepted, isinstance(statement, Delete)
                    )
        verdict_counts = verdicts.groupBy(*VERDICT_SCHEMA.names).agg(
            F.count("*").alias("row_count")
        )
        log_write = Append("script_verdicts", verdict_counts, label=run_key)
        warehouse.publish(
            *staged.writes(effects),
            *quarantine_writes,
            log_write,
            marks={run_key: True},
        )
    return warehouse.folder.read_appended("script_verdicts", run_key)


def _apply_statement(
    statement: Statement, staged: _StagedTables
) -> dict[str, StatementResult]:
    try:
        return statement.apply(staged)
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        column = error.getMessageParameters()["objectName"]
        raise UnknownColumnError(f"{statement.table} has no column {column}") from error
