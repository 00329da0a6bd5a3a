"""Four types of data quality check.

A check passes if it has no violations. Null values fail only :class:`NotNull`.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sets import union_all

Tables = Mapping[str, DataFrame]
ColumnName = tuple[str, str]

# Optional row weight: how many times each row occurs in the larger table that this one represents.
ROW_COPIES = "_row_copies"


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule on one column of a named table."""

    table: str
    column: str
    name: ClassVar[str]

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the violations of the rule, one row per failure."""

    @abstractmethod
    def failures(self, row_count: Column, reference_count: Column) -> Column:
        """Return a value's failure count from its counts in the checked and reference columns."""

    def concerns(self, value: Column) -> Column:
        """Return a predicate matching the values that could fail this check."""
        return value.isNotNull()

    @property
    def home(self) -> ColumnName:
        """The reference table and column that the checked values are compared against."""
        return self.table, self.column


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row in which the column is null."""

    name = "not_null"

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.concerns(F.col(self.column)))

    def failures(self, row_count: Column, reference_count: Column) -> Column:
        return row_count

    def concerns(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per duplicated ``value``; ``n`` is its row count."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        return _value_counts(self, tables).filter(F.col("n") > 1)

    def failures(self, row_count: Column, reference_count: Column) -> Column:
        return F.when(row_count > 1, 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct ``value`` not in ``accepted``; ``n`` is its row count.

    Strings must match exactly.
    """

    accepted: tuple[str | int, ...]
    name = "accepted_values"

    def violations(self, tables: Tables) -> DataFrame:
        return _value_counts(self, tables)

    def failures(self, row_count: Column, reference_count: Column) -> Column:
        return F.when(row_count > 0, 1)

    def concerns(self, value: Column) -> Column:
        return ~value.isin(*self.accepted)


@dataclass(frozen=True)
class Relationship(Check):
    """Checks referential integrity: one failure per row whose value is not in the parent column."""

    parent_table: str
    parent_column: str
    name = "relationships"

    def violations(self, tables: Tables) -> DataFrame:
        children = tables[self.table].filter(self.concerns(F.col(self.column)))
        parent_key = F.col(self.parent_column).try_cast(
            children.schema[self.column].dataType
        )
        parents = tables[self.parent_table].select(parent_key.alias(self.column))
        return salted_join(children, parents.distinct(), self.column, "left_anti")

    def failures(self, row_count: Column, reference_count: Column) -> Column:
        return F.when(reference_count.isNull(), row_count)

    @property
    def home(self) -> ColumnName:
        return self.parent_table, self.parent_column


def count_failures(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: ``table_name``, ``column_name``, ``check_name`` and ``failures``.

    Regardless of the number of checks, each table is scanned once, with one shuffle and no join.
    Columns that share a reference column form a group (``family``) whose values are counted
    together, so a value's counts show both whether it is duplicated and whether its parent exists.
    """
    groups: dict[ColumnName, list[ColumnName]] = {}
    for check in checks:
        columns = groups.setdefault(check.home, [check.home])
        if (check.table, check.column) not in columns:
            columns.append((check.table, check.column))

    positions = range(max(map(len, groups.values())))
    counts = (
        _unpivot_checked_values(tables, checks, groups)
        .groupBy("family", "number", "text")
        .agg(
            *[
                F.sum(F.when(F.col("place") == p, F.col("copies"))).alias(f"n{p}")
                for p in positions
            ]
        )
    )

    report = []
    for check in checks:
        columns = groups[check.home]
        position = columns.index((check.table, check.column))
        value = F.col("number" if _all_integers(tables, columns) else "text")
        applies = (F.col("family") == list(groups).index(check.home)) & check.concerns(
            value
        )
        failures = F.sum(
            F.when(applies, check.failures(F.col(f"n{position}"), F.col("n0")))
        )
        labels = [F.lit(label) for label in (check.table, check.column, check.name)]
        report.append(F.struct(*labels, zero_if_null(failures)))
    report_df = counts.agg(F.array(*report).alias("report")).select(F.inline("report"))
    return report_df.toDF("table_name", "column_name", "check_name", "failures")


def _unpivot_checked_values(
    tables: Tables,
    checks: Sequence[Check],
    groups: Mapping[ColumnName, list[ColumnName]],
) -> DataFrame:
    """Return one row per value relevant to a check, with its column's group index and position."""
    structs_by_table = defaultdict(list)
    for group_index, (reference, columns) in enumerate(groups.items()):
        is_integral = _all_integers(tables, columns)
        for position, (table, column) in enumerate(columns):
            value, null = F.col(column), F.lit(None)
            predicates = [
                check.concerns(value)
                for check in checks
                if check.home == reference
                and (table, column) in (reference, (check.table, check.column))
            ]
            value_struct = F.struct(
                F.lit(group_index).alias("family"),
                F.lit(position).alias("place"),
                (value if is_integral else null).cast("bigint").alias("number"),
                (null if is_integral else value).cast("string").alias("text"),
                reduce(or_, predicates).alias("concerned"),
            )
            structs_by_table[table].append(value_struct)

    def unpivot_table(table: str) -> DataFrame:
        df = tables[table]
        weight = F.col(ROW_COPIES) if ROW_COPIES in df.columns else F.lit(1)
        return df.select(
            F.inline(F.array(*structs_by_table[table])),
            weight.cast("bigint").alias("copies"),
        )

    return union_all(map(unpivot_table, structs_by_table)).filter("concerned")


def _all_integers(tables: Tables, columns: Sequence[ColumnName]) -> bool:
    """Return whether all columns are integers, which are cheaper to compare than strings."""
    data_types = [tables[table].schema[column].dataType for table, column in columns]
    return all(isinstance(data_type, IntegralType) for data_type in data_types)


def _value_counts(check: Check, tables: Tables) -> DataFrame:
    values = tables[check.table].select(F.col(check.column).alias("value"))
    candidates = values.filter(check.concerns(F.col("value")))
    return candidates.groupBy("value").agg(F.count("*").alias("n"))
