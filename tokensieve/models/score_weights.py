"""Estimate weights for the five score terms from forward returns."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from tokensieve.clock import HOUR, MINUTE
from tokensieve.functions.gate import is_admitted
from tokensieve.functions.scores import score_terms
from tokensieve.models.moments import compute_moments
from tokensieve.operators.quotes import get_price_quotes
from tokensieve.operators.sequences import as_of_join
from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.schemas import RATIOS
from tokensieve.sources.store import read_table


def score_weight_fit(
    spark: SparkSession,
    source: str,
    *,
    min_delay: int = 5 * MINUTE,
    max_delay: int = HOUR,
    penalty: float = 0.001,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Regress forward log returns on the five score terms.

    Returns are measured to the token's first quote between ``min_delay`` and ``max_delay`` later. The model is ridge
    regression with an unpenalized intercept, solved in closed form from covariances aggregated in Spark.
    """
    observations = read_table(spark, source, "pair_observations")
    admitted = observations.where(is_admitted(rules.gate)).withColumns(
        score_terms(rules.score)
    )
    entry_quotes = get_price_quotes(admitted, "id", *RATIOS).dropna()
    quotes = get_price_quotes(observations, "id")
    samples = (
        as_of_join(
            entry_quotes,
            quotes,
            key="id",
            probe_id="seq",
            time=col("observed_ts") + min_delay,
            after=True,
        )
        .where(col("match.observed_ts") <= col("observed_ts") + max_delay)
        .withColumn("log_return", log("match.price_usd") - log("price_usd"))
    )
    count, means, covariance = compute_moments(samples, [*RATIOS, "log_return"])
    coefficients = {}
    if count:
        weights = np.linalg.lstsq(
            covariance[:-1, :-1] + penalty * np.eye(len(RATIOS)), covariance[:-1, -1]
        )[0]
        coefficients = {
            "intercept": means[-1] - weights @ means[:-1],
            **dict(zip(RATIOS, weights, strict=True)),
        }
    rows = [(term, float(weight), count) for term, weight in coefficients.items()]
    return spark.createDataFrame(rows, "term string, weight double, samples long")
