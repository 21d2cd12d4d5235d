"""Aggregate a DataFrame into sufficient statistics for linear models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop, zeroifnull


def compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the row count, means and population covariance of non-null columns in one pass (zeros if empty)."""
    upper_indices = np.triu_indices(len(columns))
    count, means, upper_values = df.agg(
        F.count("*"),
        array(*(zeroifnull(avg(column)) for column in columns)),
        array(
            *(
                zeroifnull(covar_pop(columns[i], columns[j]))
                for i, j in zip(*upper_indices, strict=True)
            )
        ),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = upper_values
    return count, np.array(means), covariance
