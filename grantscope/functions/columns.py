"""Column helpers for the catalog's conventions on flags, sets, state sides and ids."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(column: Column | str) -> Column:
    """Coalesce a nullable boolean to false."""
    return F.coalesce(column, F.lit(False))


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind an expensive `value` within one expression, so it is evaluated once however often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so the optimizer won't inline it at every reference."""
    return F.explode(F.array(value))


def as_set(column: Column | str) -> Column:
    """Deduplicate and sort an array, dropping null elements. A null array becomes empty."""
    elements = F.coalesce(column, F.array())
    return F.sort_array(F.array_except(elements, F.array(F.lit(None))))


def collect_set_where(condition: Column, value: Column | str) -> Column:
    """Collect the distinct non-null values of the rows matching `condition` into a sorted array."""
    return F.sort_array(
        F.collect_set(
            F.when(condition, F.col(value) if isinstance(value, str) else value)
        )
    )


def null_if_empty(column: Column | str) -> Column:
    """Convert an empty array to null, since the service reports an empty privilege set as absent."""
    return F.nullif(column, F.array().cast("array<string>"))


def joined(column: Column | str) -> Column:
    """Join an array into a comma-separated string. An empty array yields an empty string."""
    return F.array_join(column, ",")


def join_or_null(column: Column | str) -> Column:
    """Join an array into a comma-separated string. An empty array yields null."""
    return joined(null_if_empty(column))


def map_lookup(column: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)),
        column,
    )


def kind_has_attribute(
    attribute: str, attributes_by_kind: Mapping[str, Iterable[str]]
) -> Column:
    """Check whether `attributes_by_kind` lists `attribute` for the row's kind."""
    return F.col("kind").isin(
        [
            kind
            for kind, attributes in attributes_by_kind.items()
            if attribute in attributes
        ]
    )


def is_on_side(*sides: str) -> Column:
    """Check whether a declared row's `side`, such as desired or recorded, is one of `sides`."""
    return F.col("side").isin(*sides)


def grant_scope() -> Column:
    """Derive a grant's scope: warehouse if database_id is null, otherwise database."""
    return F.when(F.isnull("database_id"), "warehouse").otherwise("database")


def grants_kind(scope: Column | str = "scope") -> Column:
    """Return the resource kind for grants of a scope: `<scope>_grants`."""
    return F.concat(scope, F.lit("_grants"))


def grant_id() -> Column:
    """Build the id of a grant key: warehouse/database/role, or warehouse/role at warehouse scope."""
    return F.concat_ws("/", "warehouse_id", "database_id", "role_id")
