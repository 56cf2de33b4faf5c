"""Predict which recorded grants are likely to drift through manual changes."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.grants import PRIVILEGE_LISTS
from grantscope.catalog.refresh import refresh_grant_sets
from grantscope.functions.columns import as_set, joined
from grantscope.functions.text import name_suffix
from grantscope.model import ADDRESS, GRANT_KEY, ORG
from grantscope.operators.joins import null_safe_join, union_by_name
from grantscope.session import run_in_parallel, materialize

# Feature hashing keeps the model size fixed, regardless of the number of organizations.
_NUM_FEATURES = 1 << 14

# L2 regularization strength, in training rows: a feature needs about this many rows to outweigh the prior.
_PRIOR_ROWS = 4.0
_MAX_ITERATIONS = 25


def labelled_grants(
    grant_sets: DataFrame, role_grants: DataFrame, databases: DataFrame
) -> DataFrame:
    """Return the complete recorded rows with their `drifted` label and hashed `features`.

    The features don't use the observed grants, which would leak the label.
    """
    privilege_sets = dict(
        zip(("plain", "grantable"), map(as_set, PRIVILEGE_LISTS.values()), strict=True)
    )
    feature_cols = {
        "shape": F.concat_ws("/", "scope", *map(F.size, privilege_sets)),
        "content": F.concat_ws("/", "scope", *map(joined, privilege_sets)),
        "coverage": F.concat_ws(
            "/", "scope", joined(F.sort_array(F.array_union(*privilege_sets)))
        ),
    }
    df = refresh_grant_sets(
        grant_sets.withColumns(privilege_sets), role_grants
    ).withColumns(feature_cols)
    stages = databases.select(
        ORG, "database_id", name_suffix("database_name").alias("stage")
    )
    df = null_safe_join(df, stages, [ORG, "database_id"], "left")
    hasher = FeatureHasher(
        inputCols=[ORG, "stage", *feature_cols],
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    return hasher.transform(df).select(*GRANT_KEY, "address", "drifted", "features")


def predict_drift_risk(labelled_df: DataFrame, folds: int) -> DataFrame:
    """Return the out-of-fold drift `risk` for every row, using logistic regression.

    Folds are assigned by grant key to avoid leakage: addresses with the same key get their labels from the same data.
    """
    if folds < 2:
        raise ValueError(f"folds must be at least 2, not {folds}")
    fold_col = F.pmod(F.xxhash64(*GRANT_KEY), F.lit(folds)).alias("fold")
    df = materialize(
        labelled_df.select(
            *ADDRESS,
            "drifted",
            "features",
            F.expr("double(drifted) AS label"),
            fold_col,
        )
    )

    def score_fold(fold: int) -> DataFrame:
        train_df = df.filter(F.col("fold") != fold)
        test_df = df.filter(F.col("fold") == fold)
        num_rows, num_drifted = train_df.agg(
            F.count("*"), F.count_if("drifted")
        ).first()
        if num_drifted in (0, num_rows):
            return test_df.withColumn("risk", F.lit((num_drifted + 1) / (num_rows + 2)))
        estimator = LogisticRegression(
            regParam=_PRIOR_ROWS / num_rows,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return (
            estimator.fit(train_df)
            .transform(test_df)
            .withColumn("risk", vector_to_array(F.col("probability"))[1])
        )

    predictions = run_in_parallel(
        df.sparkSession, [partial(score_fold, fold) for fold in range(folds)]
    )
    return union_by_name(
        *(fold_df.select(*ADDRESS, "drifted", "risk") for fold_df in predictions)
    )
