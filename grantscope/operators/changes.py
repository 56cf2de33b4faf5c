"""Compute and apply change sets between tables. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.model import ADD, PHASES, REMOVE
from grantscope.operators.joins import union_by_name


def flag_key_presence(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Return one row per distinct key, with a boolean presence column for each side. Uses a single shuffle."""
    bits = {name: 1 << index for index, name in enumerate(sides)}
    tagged = union_by_name(
        *(
            sides[name].select(*keys, F.lit(bit).alias("_sides"))
            for name, bit in bits.items()
        )
    )
    merged = tagged.groupBy(*keys).agg(F.bit_or("_sides").alias("_sides"))
    return merged.select(
        *keys,
        *(F.expr(f"(_sides & {bit}) != 0").alias(name) for name, bit in bits.items()),
    )


def build_change_columns(is_addition: Column) -> list[Column]:
    """Build the `action` and `phase` columns that mark a change as an addition or a removal."""
    return [
        F.when(is_addition, ADD).otherwise(REMOVE).alias("action"),
        F.when(is_addition, PHASES[ADD]).otherwise(PHASES[REMOVE]).alias("phase"),
    ]


def compute_diff(
    desired: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that turn `current` into `desired`: removals in phase 1, additions in phase 2."""
    presence = flag_key_presence(keys, wanted=desired, current=current)
    return presence.filter("wanted != current").select(
        *keys, *build_change_columns(F.col("wanted"))
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of `table` after applying removals and then additions. `added` flags new keys.

    The highest phase for each key determines whether it is kept. Both phases are therefore applied in
    a single shuffle with no intermediate state, and the operation is idempotent.
    """
    key_phases = union_by_name(
        table.select(*keys, F.lit(0).alias("phase")), changes.select(*keys, "phase")
    )
    merged = key_phases.groupBy(*keys).agg(
        F.max("phase").alias("last_phase"), (F.min("phase") > 0).alias("added")
    )
    return merged.filter(F.col("last_phase") != PHASES[REMOVE]).drop("last_phase")
