"""Data-quality rules that report what they find and then repair it.

Each rule sees the repairs of those before it. Rather than counting and filtering rule by rule, every
row carries a weight, which is the number of input rows that it stands for, and 0 once it is dropped.
A rule then only adds columns, and the counts for all rules and passes come from one aggregate.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.logic import any_of
from tillhouse.functions.numbers import finite_or_null, parse_integer
from tillhouse.operators.dedup import first_per_key_with_totals
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.schemas import TRANSACTION_KEY, ROW_ORDER_COLUMN
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently

REPORT_COLUMNS = {
    "pass_no": "int",
    "rule_no": "int",
    "rule": "string",
    "target": "string",
    "ok": "boolean",
    "n_rows": "bigint",
    "n_bad": "bigint",
}

_WEIGHT = "_weight"


@dataclass(frozen=True)
class RuleResult:
    """What a rule makes of the rows as it meets them.

    Attributes:
        n_bad: how many of the rows that a row stands for break the rule.
        repairs: the new values of the columns that the rule changes.
        holds: the verdict of a rule about the table as a whole. Other rules hold if no row is bad.
    """

    rule: str
    target: str
    n_bad: Column
    repairs: Mapping[str, Column]
    holds: bool | None = None


class Rule(Protocol):
    """Anything with this method can be given to `check_and_repair`. A repaired row must need no second repair."""

    def examine(self, rows: DataFrame) -> RuleResult: ...


def violation_count_when(condition: Column) -> Column:
    """`Finding.n_bad` for a rule that a row breaks when the condition holds."""
    return F.when(condition, F.col(_WEIGHT)).otherwise(0)


@dataclass(frozen=True)
class UniqueKey:
    """No two rows share the key. The first in `order` stays."""

    key: str
    order: str = ROW_ORDER_COLUMN

    def examine(self, rows: DataFrame) -> RuleResult:
        single = F.least(_WEIGHT, F.lit(1))
        return RuleResult(
            "uniqueness_check", self.key, F.col(_WEIGHT) - single, {_WEIGHT: single}
        )


@dataclass(frozen=True)
class NotNull:
    """The key and some other columns have values. The others are filled with 0."""

    key: str
    filled: tuple[str, ...]
    drop_null_keys: bool = True

    def examine(self, rows: DataFrame) -> RuleResult:
        types = dict(rows.dtypes)
        values = {
            name: (
                finite_or_null(F.col(name)) if types[name] == "double" else F.col(name)
            )
            for name in self.filled
        }
        repairs = {
            name: F.coalesce(value, F.lit(0).cast(types[name]))
            for name, value in values.items()
        }
        if self.drop_null_keys:
            repairs[_WEIGHT] = F.when(F.isnull(self.key), 0).otherwise(F.col(_WEIGHT))
        incomplete = any_of(map(F.isnull, [self.key, *values.values()]))
        return RuleResult(
            "null_check",
            ",".join([self.key, *self.filled]),
            violation_count_when(incomplete),
            repairs,
        )


@dataclass(frozen=True)
class MinValue:
    """No value lies below `low`. Those that do are raised to it; null passes."""

    column: str
    low: float = 0

    def examine(self, rows: DataFrame) -> RuleResult:
        value = F.col(self.column)
        raised = F.when(value < self.low, self.low).otherwise(value)
        return RuleResult(
            "range_check",
            f"{self.column}>={self.low}",
            violation_count_when(value < self.low),
            {self.column: raised},
        )


@dataclass(frozen=True)
class WholeNumber:
    """Every value is a 64-bit integer. The column becomes one, with 0 for the rest."""

    column: str

    def examine(self, rows: DataFrame) -> RuleResult:
        value = F.col(self.column)
        number = (
            value
            if dict(rows.dtypes)[self.column] == "bigint"
            else parse_integer(value.cast("string"))
        )
        repairs = {self.column: F.coalesce(number, F.lit(0))}
        return RuleResult(
            "datatype_consistency",
            f"{self.column}:int64",
            violation_count_when(number.isNull()),
            repairs,
        )


@dataclass(frozen=True)
class KeyMatchesDate:
    """A date key is non-zero exactly where there is a date. Undated rows get 0; no key is made up."""

    key: str
    date: str

    def examine(self, rows: DataFrame) -> RuleResult:
        key = F.col(self.key)
        dated = F.isnotnull(self.date)
        repairs = {self.key: F.when(dated, key).otherwise(0)}
        return RuleResult(
            "referential_integrity",
            f"{self.key} <-> {self.date}",
            violation_count_when((key != 0) != dated),
            repairs,
        )


@dataclass(frozen=True)
class MaxTailRatio:
    """A high percentile is at most `ratio` times a non-zero median. If not, values are capped at it."""

    column: str
    percentile: int = 99
    ratio: float = 50

    def examine(self, rows: DataFrame) -> RuleResult:
        value = F.col(self.column)
        high = self.percentile / 100
        found = exact_quantiles(
            rows, {"kept": F.when(F.col(_WEIGHT) > 0, value)}, [0.5, high]
        )["kept"]
        median = found.quantiles[0.5]
        cap = found.quantiles[high]
        holds = found.count > 0 and (median == 0 or cap <= self.ratio * median)
        too_large = F.lit(False) if holds else value > cap
        repairs = {self.column: F.when(too_large, cap).otherwise(value)}
        target = f"{self.column} p{self.percentile}/median<={self.ratio}"
        return RuleResult(
            "distribution_check",
            target,
            violation_count_when(too_large),
            repairs,
            holds,
        )


SALES_RULES = (
    UniqueKey(TRANSACTION_KEY),
    NotNull(TRANSACTION_KEY, ("date_key", "gross_revenue")),
    MinValue("gross_revenue"),
    WholeNumber("date_key"),
    KeyMatchesDate("date_key", "transaction_date"),
    MaxTailRatio("gross_revenue"),
)
BASIC_RULES = (
    UniqueKey(TRANSACTION_KEY),
    NotNull(TRANSACTION_KEY, ("date_key", "gross_revenue"), drop_null_keys=False),
    MinValue("gross_revenue"),
)


class _RuleStep(NamedTuple):
    pass_no: int
    rule_no: int
    finding: RuleResult


@dataclass(frozen=True)
class ValidationResult:
    """The outcome of `check_and_repair`. `rows` holds the repaired rows."""

    rows: DataFrame
    _ledger: DataFrame
    _findings: Sequence[_RuleStep]

    def report(self) -> list[dict[str, Any]]:
        """One record of `REPORT_COLUMNS` per pass and rule. This runs one job."""
        tallies = [
            f"_{kind}_{step}"
            for step in range(len(self._findings))
            for kind in ("met", "bad")
        ]
        totals = self._ledger.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in tallies)
        ).first()
        return [
            {
                "pass_no": pass_no,
                "rule_no": rule_no,
                "rule": finding.rule,
                "target": finding.target,
                "ok": (
                    totals[f"_bad_{step}"] == 0
                    if finding.holds is None
                    else finding.holds
                ),
                "n_rows": totals[f"_met_{step}"],
                "n_bad": totals[f"_bad_{step}"],
            }
            for step, (pass_no, rule_no, finding) in enumerate(self._findings)
        ]


def check_and_repair(
    rows: DataFrame,
    rules: Sequence[Rule],
    passes: int = 1,
    *,
    expect_unique: bool = False,
) -> ValidationResult:
    """Apply rules in order, `passes` times over. A `UniqueKey` rule must come first.

    Args:
        expect_unique: count the keys on their own column while the other rules run. Whole rows are
            shuffled, and the rules run again, only if that finds a repeat.
    """
    if any(isinstance(rule, UniqueKey) for rule in rules[1:]):
        raise ValueError("a UniqueKey rule must be the first rule")
    one_by_one = partial(
        _apply_rules, rows.withColumn(_WEIGHT, F.lit(1)), rules, passes
    )
    if not isinstance(rules[0], UniqueKey):
        return one_by_one()
    if expect_unique:
        repeated = rows.groupBy(rules[0].key).count().filter(F.col("count") > 1)
        n_repeated, checked = run_concurrently(
            rows.sparkSession, [repeated.count, one_by_one]
        )
        if not n_repeated:
            return checked
    weighed = first_per_key_with_totals(
        rows, [rules[0].key], rules[0].order, **{_WEIGHT: F.count("*")}
    )
    return _apply_rules(materialize(weighed, "weighed"), rules, passes)


def _apply_rules(
    weighed: DataFrame, rules: Sequence[Rule], passes: int
) -> ValidationResult:
    ledger, findings = weighed, []
    for pass_no, (rule_no, rule) in itertools.product(
        range(1, passes + 1), enumerate(rules, start=1)
    ):
        step = len(findings)
        finding = rule.examine(ledger)
        ledger = ledger.withColumns(
            {
                f"_met_{step}": F.col(_WEIGHT),
                f"_bad_{step}": finding.n_bad,
                **finding.repairs,
            }
        )
        findings.append(_RuleStep(pass_no, rule_no, finding))
    return ValidationResult(
        ledger.filter(F.col(_WEIGHT) > 0).select(*weighed.drop(_WEIGHT).columns),
        ledger,
        findings,
    )
