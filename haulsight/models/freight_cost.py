"""Estimate a shipment's expected freight cost from historical bills only.

Each mode has a tariff that is linear in distance, load-distance, weight and order value, and each of its carriers has
a markup on that tariff. Both are fitted jointly, so a very expensive or cheap carrier does not bias the tariff. Bills
are weighted inversely to shipment size, so the fit targets relative error. All usable bills are included, but
outliers from the carrier's typical price in that mode are down-weighted.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.logic import all_not_null
from haulsight.functions.names import plain_name
from haulsight.functions.numbers import clamp, smoothed_mean
from haulsight.models.features import without_outcomes
from haulsight.operators.joins import Lookup, join_on, lookup
from haulsight.pricing.distances import with_distance
from haulsight.quality.rules import DEFAULT_RULES
from haulsight.runtime import checkpoint, checkpoint_and_measure

# Tariff regression terms as SQL expressions. A lakh is 100,000 rupees of order value.
REGRESSION_TERMS = ("1.0D", "thousand_km", "thousand_km * tonnes", "tonnes", "lakhs")
# Bills within this log2 distance of the carrier's median price get full weight; the weight decays beyond it.
USUAL_DOUBLINGS = 2
# Sample weight for bills whose shipment weight or order value was imputed.
IMPUTED_SAMPLE_WEIGHT = 0.1
# Pseudo-count for shrinking a per-mode markup toward the carrier's overall markup, and the overall one toward par.
PRIOR_BILLS = 2
MIN_COST = 1.0

_IMPUTED_COLUMNS = ("tonnes", "lakhs")
# Pairwise products of the regression terms and the cost: the moment matrix in row-major order.
_MOMENT_EXPRESSIONS = {
    f"entry_{n}": f"{left} * {right}"
    for n, (left, right) in enumerate(product((*REGRESSION_TERMS, "cost"), repeat=2))
}


def _extract_features(
    orders: DataFrame, lane_distances: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    return with_distance(orders, lane_distances).select(
        "order_id",
        plain_name("shipping_mode").alias("mode"),
        plain_name("carrier").alias("firm"),
        (F.greatest("distance_km", F.lit(1)) / 1000).alias("thousand_km"),
        F.when(DEFAULT_RULES.has_usable_weight(), F.col("weight_kg") / 1000).alias(
            "tonnes"
        ),
        F.when(
            F.col("order_value").between(0.01, 1e15), F.col("order_value") / 100_000
        ).alias("lakhs"),
        *extra_columns,
    )


def _impute_features(bills: DataFrame) -> DataFrame:
    """Impute missing weight or value with the mode's mean, else the global mean, and add the sample weight `trust`."""
    bills, global_means = checkpoint_and_measure(
        bills,
        **{name: F.coalesce(F.avg(name), F.lit(0.0)) for name in _IMPUTED_COLUMNS},
    )
    mode_means = bills.groupBy("mode").agg(
        *(F.avg(name).alias(f"usual_{name}") for name in _IMPUTED_COLUMNS)
    )
    return lookup(bills, mode_means, ["mode"]).withColumns(
        {
            name: F.coalesce(name, f"usual_{name}", F.lit(global_means[name]))
            for name in _IMPUTED_COLUMNS
        }
        | {
            "trust": F.when(all_not_null(*_IMPUTED_COLUMNS), 1.0).otherwise(
                IMPUTED_SAMPLE_WEIGHT
            )
        }
    )


def _aggregate_moments(bills: DataFrame) -> DataFrame:
    """Compute weighted sums of `_MOMENT_EXPRESSIONS` and totals per mode and carrier, down-weighting outliers."""
    size = F.expr("(thousand_km + 0.1D) * (tonnes + 1)")
    summands = {
        name: f"{expr} / size / size" for name, expr in _MOMENT_EXPRESSIONS.items()
    }
    summands |= {"bills": "1", "tonnes": "tonnes", "lakhs": "lakhs"}
    median_level = F.percentile("level", 0.5, F.col("rows")).over(
        Window.partitionBy("mode", "firm")
    )
    excess_deviation = F.greatest(
        F.abs(F.col("level") - median_level) - USUAL_DOUBLINGS, F.lit(0.0)
    )
    return (
        bills.withColumn("size", size)
        .groupBy("mode", "firm", F.rint(F.log2("cost") - F.log2("size")).alias("level"))
        .agg(
            F.count("*").alias("rows"),
            F.min("cost").alias("lowest"),
            *(
                F.expr(f"sum(trust * {summand}) AS {name}")
                for name, summand in summands.items()
            ),
        )
        .withColumn("trust", F.pow(1 + excess_deviation * excess_deviation / 8, -16))
        .groupBy("mode", "firm")
        .agg(
            F.min("lowest").alias("lowest"),
            *(F.expr(f"sum(trust * {name}) AS {name}") for name in summands),
        )
    )


def _fit_rates(moments: Column, explained: Column) -> Column:
    """Fit the rates with a free scale factor per carrier, using the leading generalised eigenvector of `explained`."""
    num_terms = len(REGRESSION_TERMS)

    def solve_rates(moments: np.ndarray, explained: np.ndarray) -> np.ndarray:
        moments = moments.reshape(num_terms + 1, -1)
        gram_matrix = moments[:-1, :-1]
        cross_moments = moments[-1, :-1]
        cost_sum_squares = moments[-1, -1]
        # Regularise with the pooled bills as an extra low-weight carrier, in case the fit is otherwise underdetermined.
        explained = explained.reshape(num_terms, -1) + 1e-3 * np.outer(
            cross_moments, cross_moments
        ) / (cost_sum_squares or 1)
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
        whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
        direction = (
            whitening @ np.linalg.eigh(whitening.T @ explained @ whitening)[1][:, -1]
        )
        return direction * (direction @ cross_moments)

    @F.pandas_udf("array<double>")
    def solve(moments: pd.Series, explained: pd.Series) -> pd.Series:
        return pd.Series(list(map(solve_rates, moments, explained)))

    return solve(moments, explained)


def _fit_tariff() -> Column:
    """Aggregate `_aggregate_moments` rows into a tariff: the `rates`, mean weight and value, and `lowest` bill."""
    *cross_moments, cost_sum_squares = list(_MOMENT_EXPRESSIONS)[
        -len(REGRESSION_TERMS) - 1 :
    ]
    explained = (
        F.expr(f"sum(zeroifnull(try_divide({a} * {b}, {cost_sum_squares})))")
        for a, b in product(cross_moments, repeat=2)
    )
    return F.struct(
        _fit_rates(
            F.array(*map(F.sum, _MOMENT_EXPRESSIONS)), F.array(*explained)
        ).alias("rates"),
        *((F.sum(name) / F.sum("bills")).alias(name) for name in _IMPUTED_COLUMNS),
        F.min("lowest").alias("lowest"),
    ).alias("tariff")


def _apply_tariff(terms: list[Column]) -> Column:
    return sum(F.get("tariff.rates", index) * term for index, term in enumerate(terms))


def _estimate_markups(moments: DataFrame) -> DataFrame:
    """Estimate each mode's baseline `par` and each carrier's per-mode `markup` and `overall` markup.

    `moments` is the output of `_aggregate_moments` joined with the tariffs.
    """
    # The first row of the moment matrix holds the weighted sums of the terms and the cost.
    *terms, billed_cost = map(
        F.col, list(_MOMENT_EXPRESSIONS)[: len(REGRESSION_TERMS) + 1]
    )
    bill_count = F.col("bills")
    raw_markup = F.col("level") - F.col("par")
    levels = moments.select(
        "mode",
        "firm",
        "bills",
        F.log(F.try_divide(billed_cost, _apply_tariff(terms))).alias("level"),
    )
    baseline = F.percentile("level", 0.5, F.ceil(bill_count)).over(
        Window.partitionBy("mode")
    )
    carrier_window = Window.partitionBy("firm")
    overall_markup = smoothed_mean(
        F.sum(raw_markup * bill_count).over(carrier_window),
        F.sum(bill_count).over(carrier_window),
        0.0,
        PRIOR_BILLS,
    )
    return checkpoint(
        levels.dropna(subset="level")
        .withColumn("par", baseline)
        .withColumn("overall", overall_markup)
        .withColumn(
            "markup",
            smoothed_mean(
                raw_markup * bill_count, bill_count, F.col("overall"), PRIOR_BILLS
            ),
        )
    )


@dataclass(frozen=True)
class FreightCostModel:
    """Per-mode `tariffs`, a `general` fallback tariff for unseen modes, and log-scale carrier markups.

    A mode's `par` is its median carrier's log price level, the baseline to which markups are added.
    """

    tariffs: Lookup
    general: DataFrame
    markups: Lookup
    overall_markups: Lookup

    @classmethod
    def fit(
        cls, orders: DataFrame, lane_distances: DataFrame, min_bills: int = 20
    ) -> "FreightCostModel":
        """Fit on deduplicated `orders` with a usable bill. Modes below `min_bills` use a scaled general tariff."""
        billed_orders = orders.filter(DEFAULT_RULES.has_usable_bill())
        bills = (
            _extract_features(
                billed_orders, lane_distances, F.abs("freight_cost").alias("cost")
            )
            .distinct()
            .drop("order_id")
        )
        moments = checkpoint(_aggregate_moments(_impute_features(bills)))
        all_modes = (F.grouping("mode") == 1).alias("all_modes")
        fitted = checkpoint(
            moments.rollup("mode").agg(
                all_modes, F.sum("bills").alias("bills"), _fit_tariff()
            )
        )

        general_tariff = fitted.filter("all_modes").select("tariff")
        use_mode_tariff = F.isnotnull("mode") & (F.col("bills") >= min_bills)
        selected_tariff = (
            F.when(use_mode_tariff, F.col("tariff"))
            .otherwise(general_tariff.scalar())
            .alias("tariff")
        )
        tariffs = fitted.filter(~F.col("all_modes")).select("mode", selected_tariff)
        markups = _estimate_markups(lookup(moments, tariffs, ["mode"]))
        return cls(
            Lookup(
                join_on(
                    tariffs, markups.select("mode", "par").distinct(), ["mode"], "left"
                ),
                ["mode"],
            ),
            general_tariff,
            Lookup(markups.select("mode", "firm", "markup"), ["mode", "firm"]),
            Lookup(markups.select("firm", "overall").distinct(), ["firm"]),
        )

    def predict(
        self, orders: DataFrame, lane_distances: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Return each distinct order with `extra_columns` and a positive `predicted_cost`.

        A missing or invalid weight or value is imputed with the mode's mean.
        """
        features = _extract_features(
            without_outcomes(orders), lane_distances, *extra_columns
        )
        features = self.overall_markups.join(
            self.markups.join(self.tariffs.join(features))
        )
        imputed = features.withColumn(
            "tariff", F.coalesce("tariff", self.general.scalar())
        ).withColumns(
            {name: F.coalesce(name, f"tariff.{name}") for name in _IMPUTED_COLUMNS}
        )
        log_multiplier = F.zeroifnull("par") + F.coalesce(
            "markup", "overall", F.lit(0.0)
        )
        cost = _apply_tariff([F.expr(term) for term in REGRESSION_TERMS]) * F.exp(
            log_multiplier
        )
        clamped_cost = F.coalesce(
            clamp(cost, F.col("tariff.lowest"), DEFAULT_RULES.max_cost), F.lit(MIN_COST)
        )
        return imputed.select(
            "order_id", *extra_columns, clamped_cost.alias("predicted_cost")
        ).distinct()
