"""Data quality findings. Invalid data is reported as rows with a shared schema and never fails a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.model import ORG


def findings(
    df: DataFrame,
    code: Column | str,
    *,
    kind: Column | str | None = None,
    attribute: Column | str | None = None,
    subject: Column | str = "address",
    value: Column | str | None = None,
) -> DataFrame:
    """Return one finding per input row: (organization_id, kind, subject, attribute, code, value).

    `subject` identifies the affected record, such as an address or a request id, and `value` is the
    invalid data. Strings are treated as column names for these two, and as literals for `code`, `kind`
    and `attribute`. `kind` defaults to the `kind` column of `df`.
    """

    def cast_to_string(column: Column | str | None) -> Column:
        return (F.col(column) if isinstance(column, str) else F.lit(column)).cast(
            "string"
        )

    return df.select(
        ORG,
        F.col("kind") if kind is None else F.lit(kind).alias("kind"),
        cast_to_string(subject).alias("subject"),
        F.lit(attribute).cast("string").alias("attribute"),
        F.lit(code).alias("code"),
        cast_to_string(value).alias("value"),
    )
