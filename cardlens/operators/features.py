"""Feature engineering for authorizations, members and credit applicants.

A derived feature is null where an input is missing or a divisor is 0. The ``with_*_features`` functions
are row-wise, so they can be used for training, batch scoring and streaming.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    try_divide,
    try_subtract,
    when,
)

from cardlens.functions.binning import map_codes
from cardlens.functions.numeric import all_not_null, nan_to_null
from cardlens.operators.ordering import order_rows
from cardlens.runtime import collect_bounded, materialize
from cardlens.sources.tables import (
    BILL_COLUMNS,
    COMPONENT_COLUMNS,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
)

# Defined as SQL strings so that saved MLlib pipelines can embed the same definitions.
FRAUD_DERIVED = {
    "amount_log": "IF(amount < double('inf'), log1p(amount), NULL)",
    "hour_of_day": "IF(abs(time_s) < double('inf'), int(pmod(floor(time_s % 86400 / 3600), 24)), NULL)",
}
FRAUD_FEATURES = (*COMPONENT_COLUMNS, *FRAUD_DERIVED)

MEMBER_ATTRIBUTES = (
    "age",
    "tenure",
    "credit_limit",
    "monthly_spend",
    "utilization_rate",
    "num_products",
    "cs_contacts",
    "online_banking",
    "auto_pay",
)
CHURN_ENCODED = {"gender_enc": "gender", "card_type_enc": "card_type"}
CHURN_DERIVED = ("spend_per_month", "limit_util_amount", "cs_per_year")
CHURN_FEATURES = (*MEMBER_ATTRIBUTES, *CHURN_ENCODED, *CHURN_DERIVED)

CREDIT_RAW = (
    "limit_bal",
    "sex",
    "education",
    "marriage",
    "age",
    *STATUS_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
)
CREDIT_DERIVED = (
    "avg_delay",
    "max_delay",
    "n_delayed",
    "avg_bill",
    "avg_payment",
    "pay_ratio",
    "util_rate",
    "payment_trend",
)
CREDIT_FEATURES = (*CREDIT_RAW, *CREDIT_DERIVED)

_MAX_INLINED_CODES = 256


def with_fraud_features(authorizations: DataFrame) -> DataFrame:
    """Add the log-transformed amount and the hour of the day."""
    return authorizations.withColumns(
        {name: expr(sql) for name, sql in FRAUD_DERIVED.items()}
    )


def with_churn_features(members: DataFrame) -> DataFrame:
    """Add spend per month of tenure, the utilized credit amount, and service contacts per year."""
    tenure = col("tenure").cast("double")
    return members.withColumns(
        {
            "spend_per_month": try_divide("monthly_spend", tenure + 1),
            "limit_util_amount": nan_to_null(
                col("credit_limit") * col("utilization_rate")
            ),
            "cs_per_year": try_divide("cs_contacts", tenure / 12 + 0.1),
        }
    )


def with_credit_features(applicants: DataFrame) -> DataFrame:
    """Add aggregates of the monthly statuses, bills and payments. An aggregate is null if a month is missing."""

    def sum_columns(template: str, names: tuple[str, ...]) -> Column:
        return expr(" + ".join(template.format(name) for name in names))

    avg_bill, avg_payment = (
        sum_columns("double({})", names) / len(names)
        for names in (BILL_COLUMNS, PAYMENT_COLUMNS)
    )
    has_all_months = all_not_null(*STATUS_COLUMNS)
    return applicants.withColumns(
        {
            "avg_delay": when(
                has_all_months,
                sum_columns("double(greatest({}, 0))", STATUS_COLUMNS)
                / len(STATUS_COLUMNS),
            ),
            "max_delay": when(has_all_months, greatest(*STATUS_COLUMNS, lit(0))),
            "n_delayed": sum_columns("double({} > 0)", STATUS_COLUMNS).cast("int"),
            "avg_bill": avg_bill,
            "avg_payment": avg_payment,
            "pay_ratio": try_divide(avg_payment, avg_bill + 1),
            "util_rate": try_divide(avg_bill, col("limit_bal") + 1.0),
            "payment_trend": try_subtract(PAYMENT_COLUMNS[0], PAYMENT_COLUMNS[-1]),
        }
    )


def has_credit_features() -> Column:
    """Check that all 31 features are non-null. With non-null inputs, only the last three derived ones can be null."""
    return all_not_null(*CREDIT_RAW, "pay_ratio", "util_rate", "payment_trend")


def text_codes(df: DataFrame, column_map: Mapping[str, str]) -> dict[str, list[str]]:
    """Collect the sorted vocabularies used by :func:`with_label_codes`, to be stored with a model."""
    return {
        output_col: sorted(
            row[0]
            for row in collect_bounded(
                df.select(input_col).dropna().distinct(), f"values of {input_col}"
            )
        )
        for output_col, input_col in column_map.items()
    }


def with_stored_codes(
    df: DataFrame, column_map: Mapping[str, str], vocabs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Label-encode string columns using vocabularies from :func:`text_codes`. Unseen values become null."""
    encodings = {
        output_col: {value: i for i, value in enumerate(vocab)}
        for output_col, vocab in vocabs.items()
    }
    return df.withColumns(
        {
            output_col: map_codes(column_map[output_col], codes)
            for output_col, codes in encodings.items()
        }
    )


def with_label_codes(
    df: DataFrame, column_map: Mapping[str, str], max_inlined: int = _MAX_INLINED_CODES
) -> DataFrame:
    """Label-encode strings as zero-based indices into the column's distinct values, in code point order.

    ``column_map`` maps each output column to its input column. Nulls are preserved. A small vocabulary is
    inlined in the query plan; a large one is ranked and joined on the cluster.
    """
    encoded = df
    for output_col, input_col in column_map.items():
        vocab_df = df.select(input_col).dropna().distinct()
        values = sorted(row[0] for row in vocab_df.take(max_inlined + 1))
        if len(values) <= max_inlined:
            code = map_codes(input_col, {value: i for i, value in enumerate(values)})
        else:
            ranks = (
                order_rows(materialize(vocab_df), [input_col])
                .with_rank(output_col)
                .rows
            )
            encoded = encoded.join(
                ranks.select(input_col, output_col), input_col, "left"
            )
            code = col(output_col) - 1
        encoded = encoded.withColumn(output_col, code.cast("int"))
    return encoded
