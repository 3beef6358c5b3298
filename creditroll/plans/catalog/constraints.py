"""Validate the catalogue constraints that Parquet cannot enforce, using a single shuffle.

Each row emits constraint entries: a *definition* for its own id and natural key, and a *reference*
for each foreign key. A valid value is defined by exactly one row. Checks are numbered and keys are
compared by hash fingerprint to avoid shuffling strings.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.functions.hashing import fingerprint_sql
from creditroll.operators.keyed import union_all
from creditroll.schema import TABLES
from creditroll.sources.tables import Catalog

_CHECKS = list(product(TABLES, ["unique_id", "unique_key", "not_null"]))


class ConstraintError(ValueError):
    """Raised when a catalogue violates its constraints and must not be published."""


def find_violations(catalog: Catalog) -> DataFrame:
    """Count `broken_keys` and `affected_rows` for each `table_name` and violated `rule`.

    The rules are `unique_id`, `unique_key`, `linked_id` (a foreign key references an id missing
    from this table) and `not_null`, where a broken key is a combination of null required columns.
    """
    table_name, rule = (
        F.lit(list(names))[F.col("check_no")] for names in zip(*_CHECKS)
    )
    is_undefined = F.col("definitions") == 0
    rule = F.when(is_undefined & (rule == "unique_id"), "linked_id").otherwise(rule)
    affected_rows = F.when(is_undefined, F.col("claims")).otherwise(
        F.col("definitions")
    )
    return (
        union_all(
            catalog[name].select(_build_constraint_entries(name).alias("claims"))
            for name in TABLES
        )
        .select(F.inline("claims"))
        .filter("high IS NOT NULL")
        .groupBy("check_no", "high", "low")
        .agg(F.count_if("defines").alias("definitions"), F.count("*").alias("claims"))
        .filter("definitions <> 1")
        .groupBy(table_name.alias("table_name"), rule.alias("rule"))
        .agg(
            F.count("*").alias("broken_keys"),
            F.sum(affected_rows).alias("affected_rows"),
        )
    )


def enforce_constraints(catalog: Catalog) -> None:
    """Raise `ConstraintError` if the catalogue violates any constraint."""
    violations = [
        f"{row.affected_rows} rows break {row.rule} of {row.table_name}"
        for row in find_violations(catalog).collect()
    ]
    if violations:
        raise ConstraintError("; ".join(sorted(violations)))


def _build_constraint_entries(table_name: str) -> Column:
    """Build the array of constraint entries for each row of the table."""
    table = TABLES[table_name]
    null_bits = (
        f"nvl2({column}, 0L, {2**bit}L)" for bit, column in enumerate(table.required)
    )
    entries = [
        _constraint_entry_sql(
            table_name, "unique_key", *fingerprint_sql(table.key), defines=True
        ),
        _constraint_entry_sql(
            table_name,
            "not_null",
            f"nullif({' + '.join(null_bits)}, 0L)",
            defines=False,
        ),
    ]
    if table.id_column:
        entries.append(
            _constraint_entry_sql(
                table_name, "unique_id", table.id_column, defines=True
            )
        )
    for column, parent in table.links.items():
        entries.append(
            _constraint_entry_sql(parent, "unique_id", column, defines=False)
        )
    return F.expr(f"array({', '.join(entries)})")


def _constraint_entry_sql(
    table_name: str, rule: str, high: str, low: str = "0L", *, defines: bool
) -> str:
    """Return SQL for an entry with value (`high`, `low`). It is ignored if `high` is null."""
    check_no = _CHECKS.index((table_name, rule))
    return f"struct({check_no} AS check_no, {high} AS high, {low} AS low, {defines} AS defines)"
