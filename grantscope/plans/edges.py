"""Plan which role-to-role edges to remove and add. An edge is never updated in place."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.edges import (
    declared_edges,
    edge_id,
    has_both_endpoints,
    observed_edges,
)
from grantscope.catalog.validation import missing_attributes
from grantscope.findings import findings
from grantscope.functions.columns import is_on_side
from grantscope.model import ADDRESS, DESIRED, EDGE, RECORDED
from grantscope.operators.changes import (
    build_change_columns,
    compute_diff,
    flag_key_presence,
)
from grantscope.operators.joins import anti_join, flag_matches, union_by_name
from grantscope.plans.plan import compute_next_state


@dataclass(frozen=True)
class _Sides:
    """Declared edges split by side. `unnamed` holds desired rows missing an endpoint; their addresses never change."""

    desired: DataFrame
    unnamed: DataFrame
    recorded: DataFrame

    @classmethod
    def of(cls, declared_objects: DataFrame) -> "_Sides":
        edges = declared_edges(declared_objects)
        desired = edges.filter(is_on_side(DESIRED))
        return cls(
            desired.filter(has_both_endpoints()),
            desired.filter(~has_both_endpoints()),
            edges.filter(is_on_side(RECORDED)),
        )

    def changeable(self) -> DataFrame:
        return anti_join(
            self.recorded.filter(has_both_endpoints()), self.unnamed, ADDRESS
        )


@dataclass(frozen=True)
class EdgePlan:
    """Adds newly desired edges and removes recorded edges that are no longer desired.

    A recorded edge that is missing from the catalog is reported and kept in the state, so that a user
    can decide whether to restore it. Undeclared edges are ignored.
    """

    declared_objects: DataFrame
    roles: DataFrame

    @cached_property
    def _sides(self) -> _Sides:
        return _Sides.of(self.declared_objects)

    @cached_property
    def _recorded(self) -> DataFrame:
        return flag_matches(
            self._sides.recorded, observed_edges(self.roles), EDGE, "observed"
        )

    @cached_property
    def changes(self) -> DataFrame:
        sides = self._sides
        edges = flag_key_presence(
            EDGE,
            desired=sides.desired,
            recorded=sides.changeable(),
            observed=observed_edges(self.roles),
        )
        changed_edges = edges.filter("if(desired, NOT recorded, recorded AND observed)")
        return changed_edges.select(*EDGE, *build_change_columns(F.col("desired")))

    @cached_property
    def findings(self) -> DataFrame:
        return union_by_name(
            missing_attributes(
                union_by_name(self._sides.unnamed, self._sides.recorded)
            ),
            findings(
                self._recorded.filter(has_both_endpoints() & ~F.col("observed")),
                "edge_missing",
                value=edge_id(),
            ),
        ).distinct()

    @cached_property
    def state(self) -> DataFrame:
        edges = union_by_name(self._sides.desired, self._sides.unnamed, self._recorded)
        columns = self.declared_objects.columns
        return compute_next_state(
            edges,
            columns,
            identified=has_both_endpoints(),
            held_back=F.expr("observed IS FALSE"),
        )


def diff_role_edges(declared_objects: DataFrame) -> DataFrame:
    """Return the changes from the recorded to the desired edges, without reading the catalog."""
    sides = _Sides.of(declared_objects)
    return compute_diff(sides.desired, sides.changeable(), EDGE)
