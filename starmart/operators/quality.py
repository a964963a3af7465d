"""Data-quality operators: code matching flags and constraint checks.

Each check returns violation counts as a frame instead of raising, so a job can
report every problem at once and refuse to store anything if a count is above
zero.  Checks against a dimension ship only that dimension's distinct keys to
the tasks, and every fact-side check is one pass over the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.joins import bounded_broadcast
from starmart.session import checkpoint_root


def flag_match(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str,
               checked: bool = False) -> DataFrame:
    """Add boolean ``flag``: ``column`` equals some ``key`` value exactly.

    The keys are de-duplicated first, so the left join never multiplies rows;
    a null never matches.  As in ``joins.lookup``, keys read from files are
    sized by the planner; ``checked=True`` counts derived keys before a
    broadcast.
    """
    alias = f"__match_{flag}"
    side = keys.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    joined = df.join(bounded_broadcast(side) if checked else side,
                     F.col(column) == F.col(alias), "left")
    return joined.withColumn(flag, F.col(alias).isNotNull()).drop(alias)


def _unpivot_counts(row: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One-row frame of counts named after ``columns`` -> one row per column."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, violations)").select(
        F.lit(table).alias("table_name"), "column_name",
        F.col("violations").cast(T.LongType()).alias("violations"))


def duplicate_values(keys: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Per column of (table, frame, columns): distinct non-null values on more than one row.

    The values of all tables are counted together, as text, in one shuffle.
    """
    values = reduce(DataFrame.union, [
        frame.select(F.inline(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("key"),
                                                 F.col(c).cast("string").alias("value")) for c in columns])))
        for table, frame, columns in keys])
    repeated = values.where("value IS NOT NULL").groupBy("key", "value").count().where("count > 1")
    names = [(table, c) for table, _, columns in keys for c in columns]
    row = repeated.agg(*[F.count_if(F.col("key") == f"{table}.{c}").alias(f"v{i}")
                         for i, (table, c) in enumerate(names)])
    pairs = ", ".join(f"'{table}', '{c}', v{i}" for i, (table, c) in enumerate(names))
    return row.selectExpr(f"stack({len(names)}, {pairs}) AS (table_name, column_name, violations)")


def duplicate_ids(df: DataFrame, table: str, column: str) -> DataFrame:
    """``duplicate_values`` of one integer column, for tables too large to shuffle their ids.

    Each task marks the ids it sees in bitmaps, one per range of 32,768 ids, and only these
    bitmaps are shuffled: about a bit for an id instead of eight bytes.  A range with more
    rows than marks holds repeated ids; only such ranges are grouped by id.
    """
    ids = df.where(F.col(column).isNotNull()).select(
        F.col(column).cast(T.LongType()).alias("id"), F.bitmap_bucket_number(column).alias("range"))
    marks = F.bitmap_construct_agg(F.bitmap_bit_position("id"))
    checkpoint_root(df.sparkSession)
    surplus = ids.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), F.bitmap_count(marks).alias("marks")
                                       ).where("rows > marks").select("range").checkpoint()
    if surplus.isEmpty():
        repeated = df.sparkSession.range(0)
    else:
        repeated = ids.join(bounded_broadcast(surplus), "range", "left_semi").groupBy("id").count().where(
            "count > 1")
    return _unpivot_counts(repeated.agg(F.count(F.lit(1)).alias(column)), table, [column])


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Per column: rows where it is null.  One pass over ``df``."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(row, table, columns)


def orphan_key_counts(fact: DataFrame, table: str,
                      references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per foreign key: fact rows whose non-null value is no key of the referenced table.

    ``references`` lists (fact column, referenced frame, referenced key).  All
    lookups are broadcast flag joins in one stage, so the fact is read once.
    """
    flagged = fact.select(*{c for c, _, _ in references})
    for i, (col, ref, key) in enumerate(references):
        flagged = flag_match(flagged, col, ref, key, f"__ok{i}", checked=True)
    row = flagged.agg(*[F.count_if(F.col(col).isNotNull() & ~F.col(f"__ok{i}")).alias(col)
                        for i, (col, _, _) in enumerate(references)])
    return _unpivot_counts(row, table, [c for c, _, _ in references])


def _too_long(c: Column, limit: int) -> Column:
    return c.isNotNull() & (F.char_length(c) > F.lit(limit))


def _does_not_fit(c: Column, data_type: T.DataType) -> Column:
    # try_cast yields null exactly when the value does not fit the target
    # type; a double is truncated toward zero first, as the store would.
    return c.isNotNull() & c.try_cast(data_type).isNull()


def domain_counts(df: DataFrame, table: str, text_limits: dict[str, int],
                  numeric_types: dict[str, T.DataType]) -> DataFrame:
    """Per column: non-null values longer than the text limit or outside the numeric type.

    Run before any storage cast; one pass over ``df``.
    """
    aggs = [F.count_if(_too_long(F.col(c), n)).alias(c) for c, n in text_limits.items()]
    aggs += [F.count_if(_does_not_fit(F.col(c), t)).alias(c) for c, t in numeric_types.items()]
    return _unpivot_counts(df.agg(*aggs), table, [*text_limits, *numeric_types])


def row_checks(df: DataFrame, table: str, required: list[str] = (),
               text_limits: dict[str, int] | None = None,
               numeric_types: dict[str, T.DataType] | None = None,
               references: list[tuple[str, DataFrame, str]] = ()) -> DataFrame:
    """Every row-level check of one table in a single pass over it.

    Returns (check, table_name, column_name, violations) for required
    columns ('not_null'), references ('foreign_key') and domains ('domain').
    """
    flagged = df
    for i, (col, ref, key) in enumerate(references):
        flagged = flag_match(flagged, col, ref, key, f"__ok{i}", checked=True)
    named = []
    for c in required:
        named.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for i, (c, _, _) in enumerate(references):
        named.append(("foreign_key", c, F.count_if(F.col(c).isNotNull() & ~F.col(f"__ok{i}"))))
    for c, n in (text_limits or {}).items():
        named.append(("domain", c, F.count_if(_too_long(F.col(c), n))))
    for c, t in (numeric_types or {}).items():
        named.append(("domain", c, F.count_if(_does_not_fit(F.col(c), t))))
    row = flagged.agg(*[agg.alias(f"v{i}") for i, (_, _, agg) in enumerate(named)])
    pairs = ", ".join(f"'{kind}', '{col}', `v{i}`" for i, (kind, col, _) in enumerate(named))
    return row.selectExpr(f"stack({len(named)}, {pairs}) AS (check, column_name, violations)").select(
        "check", F.lit(table).alias("table_name"), "column_name",
        F.col("violations").cast(T.LongType()).alias("violations"))
