"""Resolve the service-assigned ids of created objects by matching those objects against a later export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.model import ORG, REQUIRED_ATTRIBUTES
from grantscope.operators.joins import anti_join, null_safe_join, union_by_name

ASSIGNED_ATTRIBUTES = ("object_id", "external_id", "location")

_CREATE_REQUEST_KEY = (ORG, "kind", "created_as")


def _with_create_attributes(df: DataFrame) -> DataFrame:
    """Add `created_as`, an array of the attribute values supplied in the object's create request."""
    attribute_cases = (
        F.when(F.col("kind") == kind, F.array(*names))
        for kind, names in REQUIRED_ATTRIBUTES.items()
    )
    return df.withColumn("created_as", F.coalesce(*attribute_cases))


def bind_objects(objects: DataFrame, observed: DataFrame) -> DataFrame:
    """Fill in `ASSIGNED_ATTRIBUTES` for unambiguous matches, and add a `status` and a count of `candidates`.

    An object that already has an id is `kept`. For any other object, the candidates are the observed
    objects with the same create attributes whose id no kept object uses. The status is `pending` if there
    are no candidates, `bound` if the match is one-to-one, and `ambiguous` otherwise, so no id is bound twice.
    """
    already_bound = objects.filter("object_id IS NOT NULL")
    unbound = _with_create_attributes(
        objects.filter("object_id IS NULL").withColumn("child_name", F.lit(None))
    )
    candidates = _with_create_attributes(
        anti_join(
            observed.filter("kind != 'role_edge'"),
            already_bound,
            [ORG, "kind", "object_id"],
        )
    )
    candidates = candidates.filter(
        F.forall("created_as", lambda value: value.isNotNull())
    )
    combined = union_by_name(
        candidates.select(
            *_CREATE_REQUEST_KEY, F.struct(*ASSIGNED_ATTRIBUTES).alias("found")
        ),
        unbound.select(*_CREATE_REQUEST_KEY),
    )
    matches = combined.groupBy(*_CREATE_REQUEST_KEY).agg(
        F.count("found").alias("candidates"),
        F.expr("if(count(*) = 2, min(found), NULL) AS found"),
    )
    status = F.expr(
        "CASE WHEN candidates = 0 THEN 'pending' WHEN found IS NULL THEN 'ambiguous' ELSE 'bound' END"
    )
    resolved_attributes = {
        name: F.coalesce(f"found.{name}", name) for name in ASSIGNED_ATTRIBUTES
    }
    classified = null_safe_join(unbound, matches, _CREATE_REQUEST_KEY).withColumns(
        {"status": status, **resolved_attributes}
    )
    return union_by_name(
        already_bound.withColumn("status", F.lit("kept")), classified
    ).select(*objects.columns, "status", "candidates")
