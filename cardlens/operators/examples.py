"""Convert raw tables to training examples and separate out the invalid rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cardlens.functions.numeric import is_binary, is_finite
from cardlens.functions.vectors import feature_array
from cardlens.operators import features
from cardlens.operators.validation import SCORING_RULES, satisfies_rules
from cardlens.runtime import materialize, repartition_if_needed


@dataclass(frozen=True)
class Examples:
    """Training and scoring views of one raw table.

    ``scorable`` holds the key, ``label`` and ``features`` of every row with complete features, regardless of
    its label. ``usable_raw`` holds the unchanged raw rows that are valid for training, and ``set_aside`` the rest.
    """

    key: str
    scorable: DataFrame
    usable_raw: DataFrame
    set_aside: DataFrame

    @property
    def usable(self) -> DataFrame:
        """The scorable rows that are labelled 0 or 1."""
        return self.scorable.where(is_binary("label"))

    def prepared(self) -> Examples:
        """Return a copy with ``scorable`` materialized, so that repeated reads do not recompute the features."""
        return replace(
            self, scorable=materialize(repartition_if_needed(self.scorable, self.key))
        )


def fraud_examples(authorizations: DataFrame) -> Examples:
    """Build the 30 fraud features for authorizations with finite values and a non-negative amount and time."""
    features_df = features.with_fraud_features(authorizations)
    return _build_examples(
        authorizations,
        features_df,
        satisfies_rules(SCORING_RULES),
        "auth_id",
        "is_fraud",
        features.FRAUD_FEATURES,
    )


def churn_examples(members: DataFrame) -> Examples:
    """Build the 14 churn features for members with a complete profile and a non-negative tenure."""
    features_df = features.with_churn_features(
        features.with_label_codes(members, features.CHURN_ENCODED)
    )
    is_scorable = is_finite(*features.CHURN_FEATURES) & (col("tenure") >= 0)
    return _build_examples(
        members,
        features_df,
        is_scorable,
        "customer_id",
        "churned",
        features.CHURN_FEATURES,
    )


def credit_examples(applicants: DataFrame) -> Examples:
    """Build the 31 credit features for applicants with no missing feature values."""
    features_df = features.with_credit_features(applicants)
    is_scorable = features.has_credit_features()
    return _build_examples(
        applicants,
        features_df,
        is_scorable,
        "applicant_id",
        "defaulted",
        features.CREDIT_FEATURES,
    )


def _build_examples(
    raw_df: DataFrame,
    features_df: DataFrame,
    is_scorable: Column,
    key: str,
    label: str,
    names: Sequence[str],
) -> Examples:
    scorable = features_df.where(is_scorable).select(
        key, col(label).alias("label"), feature_array(names).alias("features")
    )
    is_usable = is_scorable & is_binary(label)
    return Examples(
        key=key,
        scorable=scorable,
        usable_raw=features_df.where(is_usable).select(*raw_df.columns),
        set_aside=features_df.where(~is_usable).select(*raw_df.columns),
    )
