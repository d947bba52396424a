"""Score accounts by the probability that purging them would be a mistake.

Both models are trained on a point-in-time snapshot of the accounts and the outcomes that followed,
then applied at a later date. Features never use rows timestamped on or after their snapshot date.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallowkeep.functions.times import SECONDS_PER_DAY, moment, whole_seconds
from fallowkeep.operators.keys import exclude_referenced, flag_key_matches
from fallowkeep.sources.schemas import TIME_COLUMNS
from fallowkeep.sources.scratch import Materialized
from fallowkeep.sources.store import Store
from fallowkeep.sources.tables import Tables, create_small_df

PREDICTION_HORIZON = timedelta(days=90)
IDLE_AFTER = timedelta(days=7)
REGULARISATION = 0.003
INTERCEPT = "(intercept)"

LOGON_FEATURES = (
    "idle_days",
    "active_days",
    "age_days",
    "logons",
    "logons_30_days",
    "logons_90_days",
    "has_email",
)
CASH_FEATURES = ("movements", "movements_30_days")


@dataclass(frozen=True)
class ScoringModel:
    """A logistic regression for whether an account has an ``event_table`` row within the horizon.

    Attributes:
        population: Returns the accounts to score at a date, with the non-negative feature columns
            named in ``predictors``. Each feature is transformed with ``log(1 + x)``.
    """

    name: str
    population: Callable[[Tables, datetime], DataFrame]
    predictors: tuple[str, ...]
    event_table: str

    @property
    def model_table(self) -> str:
        """The name of the table that stores the coefficients as ``term`` and ``weight``."""
        return f"{self.name}_model"

    def train(self, store: Store, at: datetime) -> None:
        """Fit and store the model on features as of ``at`` and the ``PREDICTION_HORIZON`` after."""
        features_df = self.population(store, at).select("account_id", *self._terms())
        training_data = Materialized(
            self.with_outcome(features_df, store, at, "outcome")
        )
        weights = self._fit(training_data)
        training_data.release()
        weights_df = create_small_df(
            store.spark, weights.items(), "term string, weight double"
        )
        store.table(self.model_table).replace_rows(weights_df)

    def apply(self, store: Store, at: datetime) -> DataFrame:
        """Return ``account_id`` and the stored model's ``score`` for the population at ``at``."""
        weights = dict(store[self.model_table].collect())
        products = (
            weights[name] * term for name, term in zip(self.predictors, self._terms())
        )
        log_odds = sum(products, F.lit(weights[INTERCEPT]))
        score = 1 / (1 + F.exp(-log_odds))
        return self.population(store, at).select("account_id", score.alias("score"))

    def with_outcome(
        self, df: DataFrame, tables: Tables, at: datetime, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: whether the event occurred within the ``PREDICTION_HORIZON``."""
        event_time = F.col(TIME_COLUMNS[self.event_table])
        events_df = _rows_before(
            tables, self.event_table, at + PREDICTION_HORIZON
        ).filter(event_time >= moment(at))
        return flag_key_matches(df, events_df.select("account_id"), output_col)

    def _terms(self) -> list[Column]:
        return [F.log1p(name).alias(name) for name in self.predictors]

    def _fit(self, training_data: Materialized) -> dict[str, float]:
        num_positives = training_data.rows.filter("outcome").count()
        num_negatives = training_data.count - num_positives
        if not num_positives or not num_negatives:
            # A classifier cannot be fitted on a single class, so predict the smoothed base rate.
            base_log_odds = math.log((num_positives + 1) / (num_negatives + 1))
            return {INTERCEPT: base_log_odds} | dict.fromkeys(self.predictors, 0.0)
        labelled_df = training_data.rows.select(
            array_to_vector(F.array(*self.predictors)).alias("features"),
            F.col("outcome").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=REGULARISATION, maxIter=50, tol=1e-4).fit(
            labelled_df
        )
        coefficients = model.coefficients.toArray().tolist()
        return {INTERCEPT: model.intercept} | dict(zip(self.predictors, coefficients))


def build_logon_features(tables: Tables, at: datetime) -> DataFrame:
    """Compute ``last_seen_at`` and ``LOGON_FEATURES`` for accounts with a logon before ``at``."""
    logon_stats_df = (
        _rows_before(tables, "logons", at)
        .groupBy("account_id")
        .agg(
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
            F.count("*").alias("logons"),
            _count_recent("seen_at", at, days=30).alias("logons_30_days"),
            _count_recent("seen_at", at, days=90).alias("logons_90_days"),
        )
    )
    accounts_df = tables["accounts"].select(
        F.col("id").alias("account_id"),
        "registered_at",
        F.col("email").isNotNull().cast("int").alias("has_email"),
    )
    return accounts_df.join(logon_stats_df, "account_id").withColumns(
        {
            "idle_days": _days_between(F.col("last_seen_at"), moment(at)),
            "active_days": _days_between(F.col("first_seen_at"), F.col("last_seen_at")),
            "age_days": _days_between(
                F.coalesce("registered_at", "first_seen_at"), moment(at)
            ),
        }
    )


def idle_accounts(tables: Tables, at: datetime) -> DataFrame:
    """Return the accounts whose latest logon before ``at`` is older than ``IDLE_AFTER``."""
    return build_logon_features(tables, at).filter(
        F.col("last_seen_at") < moment(at - IDLE_AFTER)
    )


def prospects(tables: Tables, at: datetime) -> DataFrame:
    """Return the accounts with a logon but no payment before ``at``."""
    cash_features_df = (
        _rows_before(tables, "cash_log", at)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("movements"),
            _count_recent("logged_at", at, days=30).alias("movements_30_days"),
        )
    )
    payments_ref = (_rows_before(tables, "payments", at), "account_id")
    non_payers_df = exclude_referenced(
        build_logon_features(tables, at), "account_id", [payments_ref], "ignore"
    )
    return non_payers_df.join(cash_features_df, "account_id", "left").fillna(
        0, list(CASH_FEATURES)
    )


def _rows_before(tables: Tables, table_name: str, at: datetime) -> DataFrame:
    return tables[table_name].filter(F.col(TIME_COLUMNS[table_name]) < moment(at))


def _count_recent(time_col: str, at: datetime, days: int) -> Column:
    return F.count_if(F.col(time_col) >= moment(at - timedelta(days=days)))


def _days_between(start: Column, end: Column) -> Column:
    return F.greatest(whole_seconds(start, end), F.lit(0)) / SECONDS_PER_DAY


RETURN_SCORE = ScoringModel("return", idle_accounts, LOGON_FEATURES, "logons")
LATE_PAYER_SCORE = ScoringModel(
    "late_payer", prospects, LOGON_FEATURES + CASH_FEATURES, "payments"
)
