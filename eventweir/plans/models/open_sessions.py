"""Predict which logins will never be followed by a logout."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, lit

from eventweir.functions.clock import DAY, HOUR
from eventweir.operators.joins import skew_join
from eventweir.operators.sessions import join_logins_with_logouts
from eventweir.sources.tables import InputTables
from eventweir.topics import LOGIN, LOGOUT
from eventweir.workspace import materialize

# Hold out 25% of sessions as the test set, selected by a hash of the session id.
_TEST_SPLIT_CONDITION = "sha1(session_id) < '4'"

# Prior weight, in sessions, for smoothing each domain's rate towards the global base rate.
_PRIOR_SESSIONS = 20
_NUM_FOLDS = 5
# For a login this close to the table's latest insert, the logout may simply not be stored yet.
_RECENCY_SCALE = 6 * HOUR
_UUID_PATTERN = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def predict_missing_logout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on 75% of the stored sessions and score the held-out 25%.

    The features are the email domain's open-session rate, the time of day, the login's recency relative to the
    table's latest insert, and whether the session id is not a canonical UUID. Held-out labels are never used
    for training or features.
    """
    inputs = InputTables(spark, data_dir)
    logins = inputs.state(LOGIN)
    sessions = materialize(
        join_logins_with_logouts(logins, inputs.state(LOGOUT)).selectExpr(
            "session_id",
            "unix_micros(login_time) AS login",
            "substring_index(email, '@', -1) AS domain",
            "logout_time IS NULL AS left_open",
            f"if({_TEST_SPLIT_CONDITION}, -1, pmod(xxhash64(session_id), {_NUM_FOLDS})) AS fold",
        )
    )
    train_count, open_count = (
        sessions.where("fold >= 0")
        .selectExpr("count(*)", "count_if(left_open)")
        .first()
    )
    base_rate = (open_count + 1) / (train_count + 2)
    if not 0 < open_count < train_count:
        return sessions.where("fold < 0").select(
            "session_id", "left_open", lit(base_rate).alias("probability")
        )

    features = _build_features(
        table_end=logins.selectExpr("unix_micros(max(insert_date))").first()[0]
    )
    sessions = skew_join(
        sessions,
        _compute_out_of_fold_domain_rates(sessions, base_rate),
        ["domain", "fold"],
    )
    train_df = sessions.where("fold >= 0").select(
        expr("double(left_open) AS label"),
        array_to_vector(array(*features)).alias("features"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
    logit = sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return sessions.where("fold < 0").select(
        "session_id", "left_open", (1 / (1 + exp(-logit))).alias("probability")
    )


def _compute_out_of_fold_domain_rates(
    sessions: DataFrame, base_rate: float
) -> DataFrame:
    """Target-encode each domain per fold, using only the other training folds to avoid label leakage."""
    fold_counts = sessions.groupBy("domain", "fold").agg(
        expr("count_if(fold >= 0) AS trained"),
        expr("count_if(fold >= 0 AND left_open) AS open"),
    )
    train_count, open_count = (
        f"sum({column}) OVER (PARTITION BY domain) - {column}"
        for column in ("trained", "open")
    )
    rate_expr = f"({open_count} + {_PRIOR_SESSIONS * base_rate}D) / ({train_count} + {_PRIOR_SESSIONS})"
    return fold_counts.selectExpr("domain", "fold", f"{rate_expr} AS domain_rate")


def _build_features(table_end: int) -> list[Column]:
    angle = f"pmod(login, {DAY}) * {2 * math.pi / DAY}D"
    return [
        expr("ln(domain_rate / (1 - domain_rate))"),
        *[
            expr(f"{trig_func}({harmonic} * {angle})")
            for trig_func in ("sin", "cos")
            for harmonic in (1, 2)
        ],
        expr(f"exp(-abs(login - {table_end}) / {_RECENCY_SCALE})"),
        (~col("session_id").rlike(_UUID_PATTERN)).cast("double"),
    ]
