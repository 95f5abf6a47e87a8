"""Data-quality checks and the four gates of the monthly run.

A check is three aggregate expressions (observed, expected, passed) over one
table. ``evaluate`` (one gate) and ``evaluate_all`` (several gates) compute
all checks on a table in a single aggregate, so checking costs one scan per
table read, and turn the one-row results into one row per check. ``enforce`` then collects those few rows and raises the first
failure. Evaluating is kept apart from raising on purpose: an error hidden in a
projected column can be pruned away by the optimizer, so a gate must look at
its results explicitly.

A check whose observed value cannot be computed (null) counts as failed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.money import exact_sum, total_or_zero, within_tolerance
from cellarbook.operators.reconcile import duplicate_groups
from cellarbook.operators.scoring import ordinary, premium

RESULT_COLUMNS = ["gate", "position", "check", "observed", "expected", "passed"]

# Gate names, as the monthly run reports them (its pass line is "PASS: <name>").
CLEANING_GATE = "tests_nettoyage"
JOIN_GATE = "tests_jointure"
TOTALS_GATE = "tests_totaux"
CLASSIFICATION_GATE = "validation_tri_vins"

# Default expectations: the figures of the dataset the run was first built for.
DEFAULT_ERP_ROWS = 825
DEFAULT_WEB_ROWS = 714
DEFAULT_MERGED_ROWS = 714
DEFAULT_CONTROL_TOTAL = 70568.60
DEFAULT_PREMIUM_ROWS = 30
DEFAULT_TOLERANCE = 0.01

# Failure messages of each gate's checks, in check order ({n} is the expected
# count, {control} the control total with two decimals).
CLEANING_MESSAGES = [
    "ERREUR TEST: Doublons dans erp_clean",
    "ERREUR TEST: Doublons dans web_clean",
    "ERREUR TEST: Volume erp_clean != {n}",
    "ERREUR TEST: Volume web_clean != {n}",
]
JOIN_MESSAGES = [
    "ERREUR TEST: product_id nul détecté après jointure!",
    "ERREUR TEST: id_web nul détecté après jointure!",
    "ERREUR TEST: Doublons détectés après jointure",
    "ERREUR TEST: Volume table fusionnée != {n}",
]
TOTALS_MESSAGES = [
    "ERREUR TEST: total_sales nul détecté avant export du rapport!",
    "ERREUR TEST: chiffre_affaires nul détecté avant export du rapport!",
    "ERREUR TEST: CA total != {control} €",
]
CLASSIFICATION_MESSAGES = [
    "ERREUR TEST: Vins premium != {n}",
    "ERREUR TEST: Nombre incohérent de vins ordinaires!",
    "ERREUR TEST: Un vin premium a un z_score incohérent!",
    "ERREUR TEST: Un vin ordinaire a un z_score incohérent!",
    "ERREUR TEST: CA total != {control} €",
]


class GateFailure(RuntimeError):
    """A gate found a failed check; carries the gate's result rows."""

    def __init__(self, gate: str, message: str, results: DataFrame | None = None):
        super().__init__(message)
        self.gate = gate
        self.message = message
        self.results = results


@dataclass(frozen=True)
class Check:
    """One check: aggregate expressions over the table named ``table``."""

    position: int
    name: str
    table: str
    observed: Column
    expected: Column
    message: str
    passed: Column | None = None

    def passed_expr(self) -> Column:
        if self.passed is not None:
            return F.coalesce(self.passed, F.lit(False))
        return F.coalesce(self.observed.cast("double") == self.expected.cast("double"), F.lit(False))


@dataclass
class Gate:
    name: str
    checks: list[Check]
    # Derived tables some checks read, built from the gate's input tables.
    derived: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = field(default_factory=dict)

    def pass_line(self) -> str:
        return f"PASS: {self.name}"

    def message(self, position: int) -> str:
        for check in self.checks:
            if check.position == position:
                return check.message
        raise KeyError(position)


def _rows(expr: Column | None = None) -> Column:
    if expr is None:
        return F.count(F.lit(1)).cast("double")
    return F.count_if(expr).cast("double")


def _const(value: float) -> Column:
    return F.lit(float(value))


def _with_derived(gates: Sequence[Gate], tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``tables`` plus the derived tables that the gates' checks read."""
    derived = {name: build for gate in gates for name, build in gate.derived.items()}
    return {name: build(tables) for name, build in derived.items()} | tables


def _wide(gates: Sequence[Gate], tables: dict[str, DataFrame]) -> DataFrame:
    """One row with observed, expected and passed of every check of ``gates``.

    Checks reading the same table are computed in one aggregate, whichever
    gate they belong to, so each input table is scanned once.
    """
    sources = _with_derived(gates, tables)
    checks = [(g, c) for g, gate in enumerate(gates) for c in gate.checks]
    row = None
    for table in dict.fromkeys(c.table for _, c in checks):
        exprs = []
        for g, c in checks:
            if c.table == table:
                exprs += [
                    c.observed.cast("double").alias(f"o{g}_{c.position}"),
                    c.expected.cast("double").alias(f"e{g}_{c.position}"),
                    c.passed_expr().alias(f"p{g}_{c.position}"),
                ]
        one = sources[table].agg(*exprs)
        row = one if row is None else row.crossJoin(one)
    return row


def evaluate_all(gates: Sequence[Gate], tables: dict[str, DataFrame]) -> DataFrame:
    """One result row per check of every gate: gate, position, check, observed, expected, passed."""
    wide = _wide(gates, tables)
    rows = F.array(
        *[
            F.struct(
                F.lit(gate.name).alias("gate"),
                F.lit(c.position).cast("int").alias("position"),
                F.lit(c.name).alias("check"),
                F.col(f"o{g}_{c.position}").alias("observed"),
                F.col(f"e{g}_{c.position}").alias("expected"),
                F.coalesce(F.col(f"p{g}_{c.position}"), F.lit(False)).alias("passed"),
            )
            for g, gate in enumerate(gates)
            for c in gate.checks
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def evaluate(gate: Gate, tables: dict[str, DataFrame]) -> DataFrame:
    """One result row per check of one gate."""
    return evaluate_all([gate], tables)


def verdict(gate: Gate, tables: dict[str, DataFrame]) -> DataFrame:
    """One row, ``result``: the first failed check's message in position order, or the pass line."""
    wide = _wide([gate], tables)
    expr = None
    for c in sorted(gate.checks, key=lambda c: c.position):
        failed = ~F.coalesce(F.col(f"p0_{c.position}"), F.lit(False))
        expr = F.when(failed, F.lit(c.message)) if expr is None else expr.when(failed, F.lit(c.message))
    return wide.select(expr.otherwise(F.lit(gate.pass_line())).alias("result"))


def failures_by_run(
    gates: Sequence[Gate], tables: dict[str, DataFrame], runs: DataFrame, run: str = "run_id"
) -> DataFrame:
    """Evaluate the gates for many runs at once, each on its own rows.

    ``runs`` holds each value of the column ``run`` once. It comes back with one
    column per gate, named like it: the message of the run's first failed check
    by position, or null where the run passes. A run without rows in a table is
    checked as an empty table.
    """
    sources = _with_derived(gates, tables)
    out = runs
    for table in dict.fromkeys(c.table for gate in gates for c in gate.checks):
        passed = F.struct(
            *[c.passed_expr().alias(f"{gate.name}_{c.position}") for gate in gates for c in gate.checks if c.table == table]
        )
        per_run = sources[table].groupBy(run).agg(passed.alias("_rows"))
        without_rows = sources[table].where(F.lit(False)).agg(passed.alias("_none"))
        out = (
            out.join(per_run, run, "left")
            .crossJoin(F.broadcast(without_rows))
            .withColumn(f"_{table}", F.coalesce("_rows", "_none"))
            .drop("_rows", "_none")
        )

    def message(gate: Gate) -> Column:
        checks = sorted(gate.checks, key=lambda c: c.position)
        failed = [F.when(~F.col(f"_{c.table}.{gate.name}_{c.position}"), F.lit(c.message)) for c in checks]
        return F.coalesce(*failed).alias(gate.name)

    return out.select(run, *[message(gate) for gate in gates])


def first_failure(gate: Gate, results: DataFrame) -> str | None:
    """Message of the first failed check, or None; collects at most one row per check."""
    failed = sorted(r["position"] for r in results.where(~F.col("passed")).select("position").collect())
    return gate.message(failed[0]) if failed else None


def enforce(gate: Gate, results: DataFrame) -> DataFrame:
    """Raise GateFailure with the first failed check's message; return the results when all pass."""
    message = first_failure(gate, results)
    if message is not None:
        raise GateFailure(gate.name, message, results)
    return results


# ---- the four gates -------------------------------------------------------


def _format_total(control: float) -> str:
    return f"{control:.2f}"


def cleaning_gate(erp_rows: int = DEFAULT_ERP_ROWS, web_rows: int = DEFAULT_WEB_ROWS) -> Gate:
    """Unique keys in erp_clean and web_clean, and their expected row counts."""
    m = CLEANING_MESSAGES
    return Gate(
        CLEANING_GATE,
        [
            Check(1, "erp_unique", "erp_clean", _rows() - F.count_distinct("product_id"), _const(0), m[0]),
            Check(2, "web_unique", "web_clean", _rows() - F.count_distinct("id_web"), _const(0), m[1]),
            Check(3, "erp_rows", "erp_clean", _rows(), _const(erp_rows), m[2].format(n=erp_rows)),
            Check(4, "web_rows", "web_clean", _rows(), _const(web_rows), m[3].format(n=web_rows)),
        ],
    )


def join_gate(merged_rows: int = DEFAULT_MERGED_ROWS, by: Sequence[str] = ()) -> Gate:
    """No null keys after the join, unique key pairs (within ``by``), the expected joined row count."""
    m = JOIN_MESSAGES
    return Gate(
        JOIN_GATE,
        [
            Check(1, "product_id_not_null", "merged", _rows(F.col("product_id").isNull()), _const(0), m[0]),
            Check(2, "id_web_not_null", "merged", _rows(F.col("id_web").isNull()), _const(0), m[1]),
            Check(3, "key_pairs_unique", "merged_duplicate_groups", _rows(), _const(0), m[2]),
            Check(4, "merged_rows", "merged", _rows(), _const(merged_rows), m[3].format(n=merged_rows)),
        ],
        derived={"merged_duplicate_groups": lambda t: duplicate_groups(t["merged"], [*by, "product_id", "id_web"])},
    )


def revenue_check(
    position: int, table: str, control: float, tolerance: float, message: str
) -> Check:
    """Exact revenue sum (0 when none) strictly within ``tolerance`` of ``control``."""
    total = F.coalesce(exact_sum("chiffre_affaires"), F.lit(0).cast("decimal(38,10)"))
    return Check(
        position,
        "revenue_total",
        table,
        total_or_zero("chiffre_affaires"),
        _const(control),
        message.format(control=_format_total(control)),
        passed=within_tolerance(total, control, tolerance),
    )


def totals_gate(control: float = DEFAULT_CONTROL_TOTAL, tolerance: float = DEFAULT_TOLERANCE) -> Gate:
    """No missing units or revenue, and the grand total matching the control figure."""
    m = TOTALS_MESSAGES
    return Gate(
        TOTALS_GATE,
        [
            Check(1, "total_sales_not_null", "merged", _rows(F.col("total_sales").isNull()), _const(0), m[0]),
            Check(2, "chiffre_affaires_not_null", "merged", _rows(F.col("chiffre_affaires").isNull()), _const(0), m[1]),
            revenue_check(3, "merged", control, tolerance, m[2]),
        ],
    )


def classification_gate(
    premium_rows: int = DEFAULT_PREMIUM_ROWS,
    control: float = DEFAULT_CONTROL_TOTAL,
    tolerance: float = DEFAULT_TOLERANCE,
) -> Gate:
    """Expected premium count, all others ordinary, disjoint classes, unchanged total."""
    m = CLASSIFICATION_MESSAGES
    return Gate(
        CLASSIFICATION_GATE,
        [
            Check(1, "premium_rows", "scored", _rows(premium()), _const(premium_rows), m[0].format(n=premium_rows)),
            Check(2, "ordinary_rows", "scored", _rows(ordinary()), _rows() - F.lit(premium_rows), m[1]),
            Check(3, "premium_and_ordinary", "scored", _rows(premium() & ordinary()), _const(0), m[2]),
            Check(4, "ordinary_and_premium", "scored", _rows(ordinary() & premium()), _const(0), m[3]),
            revenue_check(5, "scored", control, tolerance, m[4]),
        ],
    )


# ---- single checks with their own report shape ----------------------------


def check_unique_key(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (table, key column): rows, distinct non-null keys, passed = rows == distinct keys."""
    out = None
    for table_name, df, key in tables:
        one = df.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_keys"),
        ).withColumn("passed", F.col("rows") == F.col("distinct_keys"))
        out = one if out is None else out.unionByName(one)
    return out


def check_row_count(tables: Sequence[tuple[str, DataFrame, int]]) -> DataFrame:
    """Per table: rows, expected, passed = rows == expected."""
    out = None
    for table_name, df, expected in tables:
        one = df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("rows")).select(
            "table_name",
            "rows",
            F.lit(expected).cast("bigint").alias("expected"),
            (F.col("rows") == F.lit(expected)).alias("passed"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows where it is null, passed = none."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in columns]
    )
    return wide.select(F.explode(rows).alias("r")).select(
        "r.column_name", "r.null_rows", (F.col("r.null_rows") == 0).alias("passed")
    )


def check_unique_composite(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups of key tuples holding more than one row (nulls group together) and their rows."""
    return duplicate_groups(df, list(keys)).agg(
        F.count(F.lit(1)).alias("duplicated_groups"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("duplicated_rows"),
    ).withColumn("passed", F.col("duplicated_groups") == 0)


def check_control_total(
    merged: DataFrame, control: float = DEFAULT_CONTROL_TOTAL, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """total (exact, 0 when none), control, passed only strictly within the tolerance."""
    total = F.coalesce(exact_sum("chiffre_affaires"), F.lit(0).cast("decimal(38,10)"))
    return merged.agg(
        total.cast("double").alias("total"),
        F.lit(float(control)).alias("control"),
        within_tolerance(total, control, tolerance).alias("passed"),
    )


def within_tolerance_report(
    merged: DataFrame, control: float = DEFAULT_CONTROL_TOTAL, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """total, control, |total - control| and whether it is strictly below the tolerance."""
    total = F.coalesce(exact_sum("chiffre_affaires"), F.lit(0).cast("decimal(38,10)"))
    return merged.agg(
        total.cast("double").alias("total"),
        F.lit(float(control)).alias("control"),
        F.abs(total - F.lit(control).cast("decimal(38,10)")).cast("double").alias("difference"),
        within_tolerance(total, control, tolerance).alias("within"),
    )


def check_class_count(scored: DataFrame, expected: int = DEFAULT_PREMIUM_ROWS) -> DataFrame:
    return scored.agg(F.count_if(premium()).alias("premium_rows")).select(
        "premium_rows",
        F.lit(expected).cast("bigint").alias("expected"),
        (F.col("premium_rows") == F.lit(expected)).alias("passed"),
    )


def check_class_remainder(scored: DataFrame, premium_rows: int = DEFAULT_PREMIUM_ROWS) -> DataFrame:
    return scored.agg(
        F.count_if(ordinary()).alias("ordinary_rows"),
        (F.count(F.lit(1)) - F.lit(premium_rows)).cast("bigint").alias("expected"),
    ).withColumn("passed", F.col("ordinary_rows") == F.col("expected"))


def check_classes_disjoint(scored: DataFrame, first: Column | None = None, second: Column | None = None) -> DataFrame:
    first = premium() if first is None else first
    second = ordinary() if second is None else second
    return scored.agg(F.count_if(F.coalesce(first & second, F.lit(False))).alias("overlap_rows")).withColumn(
        "passed", F.col("overlap_rows") == 0
    )


def class_counts(scored: DataFrame) -> DataFrame:
    """all_rows, premium_rows, ordinary_rows, unscored remainder and their consistency."""
    return (
        scored.agg(
            F.count(F.lit(1)).alias("all_rows"),
            F.count_if(premium()).alias("premium_rows"),
            F.count_if(ordinary()).alias("ordinary_rows"),
        )
        .withColumn("unscored_rows", F.col("all_rows") - F.col("premium_rows") - F.col("ordinary_rows"))
        .withColumn("consistent", F.col("ordinary_rows") == F.col("all_rows") - F.col("premium_rows"))
    )
