"""Common planner interface and next-state computation."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import is_on_side
from grantscope.model import ADDRESS, DESIRED, RECORDED, SIDES


class Plan(Protocol):
    """A planner's three output DataFrames, each built lazily on first access."""

    @property
    def changes(self) -> DataFrame:
        """One row per removal (phase 1) or addition (phase 2)."""

    @property
    def findings(self) -> DataFrame:
        """The skipped changes and the reason for each."""

    @property
    def state(self) -> DataFrame:
        """The declared rows to record after the changes are applied."""


def compute_next_state(
    df: DataFrame, columns: Sequence[str], *, identified: Column, held_back: Column
) -> DataFrame:
    """Return the row to record for each address, if any, selected from its rows on all sides.

    `identified` is true if a row has a complete key, and `held_back` is true if the plan skips that key.
    A desired row that was planned is recorded. Otherwise the previous row (recorded, falling back to
    legacy) is kept, unless the plan removes the resource it describes.
    """
    row_struct = F.struct(
        *columns,
        identified.alias("_identified"),
        (identified & ~held_back).alias("_planned"),
    )
    desired, recorded, legacy = (
        F.first(F.when(is_on_side(side), row_struct), ignorenulls=True)
        for side in SIDES
    )
    next_row_sql = "CASE WHEN desired._planned THEN desired WHEN NOT desired._identified OR NOT old._planned THEN old END"
    return (
        df.groupBy(*ADDRESS)
        .agg(desired.alias("desired"), F.coalesce(recorded, legacy).alias("old"))
        .selectExpr(f"{next_row_sql} AS chosen")
        .filter("chosen IS NOT NULL")
        .select(*(f"chosen.{column}" for column in columns))
        .replace(DESIRED, RECORDED, subset=["side"])
    )
