"""Least squares regression from a Gram matrix, so any number of models can be fitted from one pass over the data."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

_TOLERANCE = 1e-10


class TreatmentEffect(NamedTuple):
    """A treatment coefficient and each row's ``influence`` on it. Both are null if it cannot be estimated.

    To get the cluster-robust variance of the coefficient, sum the influence within each independent
    cluster, then sum the squares of those totals.
    """

    value: Column
    influence: Column


def compute_gram_matrix(
    df: DataFrame, columns: Sequence[str], num_categories: int = 0
) -> pd.DataFrame:
    """Compute the Gram matrix (X'X) of ``columns`` as a labelled pandas DataFrame.

    ``num_categories`` adds that many sparse features, labelled by index. Each row supplies them in the
    arrays ``category`` (indices) and ``amount`` (values). Amounts for the same category are summed.
    """
    labels = [*columns, *range(num_categories)]

    def compute_partial_grams(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = batch[list(columns)].to_numpy(float)
            indices = np.arange(len(columns))
            if num_categories:
                categories, col_indices = np.unique(
                    np.concatenate(batch["category"].values), return_inverse=True
                )
                row_indices = np.repeat(
                    np.arange(len(batch)), batch["category"].map(len)
                )
                amounts = np.zeros((len(batch), len(categories)))
                np.add.at(
                    amounts,
                    (row_indices, col_indices),
                    np.concatenate(batch["amount"].values),
                )
                matrix = np.hstack([matrix, amounts])
                indices = np.append(indices, len(columns) + categories)
            sums = matrix.T @ matrix
            left, right = np.nonzero(sums)
            yield pd.DataFrame(
                {
                    "left": indices[left],
                    "right": indices[right],
                    "product": sums[left, right],
                }
            )

    features = df.select(*columns, *(["category", "amount"] if num_categories else []))
    partial_grams = features.mapInPandas(
        compute_partial_grams, "left long, right long, product double"
    )
    left, right, total = map(
        np.asarray,
        partial_grams.groupBy("left", "right").sum("product").toArrow().columns,
    )
    gram = np.zeros((len(labels), len(labels)))
    gram[left, right] = total
    return pd.DataFrame(gram, labels, labels)


def fit_treatment_effect(
    gram: pd.DataFrame,
    outcome: str,
    treatment: str,
    *controls: str | int,
    within: WindowSpec | None = None,
) -> TreatmentEffect:
    """Regress ``outcome`` on ``treatment`` and ``controls``. Controls may be collinear.

    An integer control is a dummy variable for that ``category_number``. If ``gram`` was computed from
    group-demeaned data, ``within`` must be the window over those groups.
    """

    def linear_combination(weights: pd.Series) -> Column:
        value = _weighted_sum(weights)
        return value if within is None else value - F.avg(value).over(within)

    treatment_resid = _residual_weights(gram, treatment, list(controls))
    treatment_rss = treatment_resid @ gram @ treatment_resid
    if treatment_rss <= 10 * _TOLERANCE * max(gram.at[treatment, treatment], 1):
        null_col = F.lit(None).cast("double")
        return TreatmentEffect(null_col, null_col)
    coef = float(treatment_resid @ gram[outcome] / treatment_rss)
    resid = _residual_weights(gram, outcome, [treatment, *controls])
    return TreatmentEffect(
        F.lit(coef),
        linear_combination(treatment_resid / treatment_rss) * linear_combination(resid),
    )


def _residual_weights(
    gram: pd.DataFrame, target: str, predictors: list[str]
) -> pd.Series:
    """Return the column weights that give the residual of ``target`` regressed on ``predictors``."""
    weights = pd.Series(0.0, gram.index)
    coefs, *_ = np.linalg.lstsq(
        gram.loc[predictors, predictors], gram.loc[predictors, target], _TOLERANCE
    )
    weights.loc[target], weights.loc[predictors] = 1.0, -coefs
    return weights


def _weighted_sum(weights: pd.Series) -> Column:
    terms_sql = " + ".join(
        f"{name} * {weight:.17e}"
        for name, weight in weights.items()
        if isinstance(name, str)
    )
    category_weights = ", ".join(
        f"{weight:.17e}"
        for name, weight in weights.items()
        if not isinstance(name, str)
    )
    return F.expr(
        f"{terms_sql} + array({category_weights})[category_number]"
        if category_weights
        else terms_sql
    )
