"""Pack grants into one bitmask per role and target.

Joining grants to the principals that hold them is the most expensive step of an audit. Packing first
lets that join process one narrow row per target instead of one per privilege.

Each documented privilege has a slot. Any other privilege uses slot 0 of a separate row, with its name
in `other_privilege`, so the encoding is lossless. Each slot has two bits: one in the lower half of the
mask for holding the privilege, and one in the upper half for holding it with the grant option.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.model import DOCUMENTED_PRIVILEGES, PERMISSION, ROLE_ID

_PRIVILEGE_SLOTS = [
    None,
    *sorted({name for names in DOCUMENTED_PRIVILEGES.values() for name in names}),
]

HELD_BITS = (1 << len(_PRIVILEGE_SLOTS)) - 1
GRANTABLE_BITS = HELD_BITS << len(_PRIVILEGE_SLOTS)

MASK_TARGET_KEY = ("warehouse_id", "database_id", "other_privilege")


def with_privilege_bit(grants: DataFrame) -> DataFrame:
    """Add `other_privilege` and the single `bit` that encodes each grant's privilege and grant option."""
    slotted = grants.withColumn(
        "slot",
        F.array_position(F.lit(_PRIVILEGE_SLOTS[1:]), F.col("privilege")).cast("int"),
    )
    return slotted.selectExpr(
        "*",
        "if(slot = 0, privilege, NULL) AS other_privilege",
        f"shiftleft(1L, slot + if(with_grant, {len(_PRIVILEGE_SLOTS)}, 0)) AS bit",
    )


def add_implied_held_bits(mask: Column) -> Column:
    """Return the mask with the held bit set for every grantable privilege."""
    return mask.bitwiseOR(F.shiftright(mask, len(_PRIVILEGE_SLOTS)))


def pack_masks(role_grants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate grants into one `bits` mask per role, `MASK_TARGET_KEY` and `by` columns."""
    grouped = with_privilege_bit(role_grants).groupBy(*ROLE_ID, *MASK_TARGET_KEY, *by)
    return grouped.agg(add_implied_held_bits(F.bit_or("bit")).alias("bits"))


def unpack_masks(masks: DataFrame, holder_columns: Sequence[str]) -> DataFrame:
    """Expand `bits` into one row per holder and permission, with its `with_grant` flag."""
    held_privileges = explode_slots(masks).filter(privilege_level("bits") > 0)
    return held_privileges.select(
        *holder_columns, *PERMISSION, (privilege_level("bits") == 2).alias("with_grant")
    )


def explode_slots(masks: DataFrame) -> DataFrame:
    """Explode each row into one row per `slot` and its `privilege`, for the caller to filter by `privilege_level`."""
    slots = masks.select(
        "*", F.posexplode(F.lit(_PRIVILEGE_SLOTS)).alias("slot", "documented")
    )
    return slots.withColumn("privilege", F.coalesce("documented", "other_privilege"))


def explode_bits(masks: DataFrame) -> DataFrame:
    """Invert `with_privilege_bit`: return a row with `privilege` and `with_grant` for every bit set in `bits`."""
    candidate_bits = explode_slots(masks).withColumn(
        "with_grant", F.explode(F.lit([False, True]))
    )
    return candidate_bits.filter(has_bit("bits"))


def has_bit(mask_column: str) -> Column:
    """Check whether the mask has the bit set for the row's `slot` and `with_grant`."""
    return F.expr(
        f"getbit({mask_column}, slot + if(with_grant, {len(_PRIVILEGE_SLOTS)}, 0)) = 1"
    )


def privilege_level(mask_column: str) -> Column:
    """Return the mask's level for the row's `slot`: 0 if not held, 1 if held, 2 if held with the grant option."""
    return F.expr(
        f"getbit({mask_column}, slot) + getbit({mask_column}, slot + {len(_PRIVILEGE_SLOTS)})"
    )
