"""Linear regression of model latency: a fixed delay plus a cost per prompt token and per completion token."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    lit,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from tracelake.plans.joins import skew_aware_join
from tracelake.session import checkpoint

# Calls slower than this multiple of the initial prediction are treated as stalls and excluded from the refit.
STALL_FACTOR = 2.5
# Added to the token variances so that a solution exists even when the counts are constant or collinear.
RIDGE_PENALTY = 1.0


def predict_latency(training_data: DataFrame, calls: DataFrame) -> DataFrame:
    """Fit a linear regression of `elapsed_ms` per model, and add `predicted_ms` to `calls`.

    Both inputs need `completion_id`, `model`, `prompt_tokens` and `completion_tokens`. Each fit covers all models in
    one aggregation. Unseen models fall back to the global fit. Returns an empty DataFrame if `training_data` is empty.
    """
    initial_predictions = _with_prediction(
        training_data, _fit_least_squares(training_data)
    )
    is_stall = col("elapsed_ms") > STALL_FACTOR * col("predicted_ms")
    return _with_prediction(
        calls, _fit_least_squares(initial_predictions.filter(~is_stall))
    )


def _fit_least_squares(training_data: DataFrame) -> DataFrame:
    """Compute least-squares coefficients per model from means and covariances, plus a global fit with null `model`."""
    prompt = "prompt_tokens"
    completion = "completion_tokens"
    elapsed = "elapsed_ms"
    prompt_var = var_pop(prompt) + RIDGE_PENALTY
    completion_var = var_pop(completion) + RIDGE_PENALTY
    feature_cov = covar_pop(prompt, completion)
    prompt_elapsed_cov = covar_pop(prompt, elapsed)
    completion_elapsed_cov = covar_pop(completion, elapsed)

    def compute_slope(
        target_cov: Column, other_target_cov: Column, other_var: Column
    ) -> Column:
        determinant = prompt_var * completion_var - feature_cov * feature_cov
        return zeroifnull(
            try_divide(
                target_cov * other_var - other_target_cov * feature_cov, determinant
            )
        )

    prompt_slope = compute_slope(
        prompt_elapsed_cov, completion_elapsed_cov, completion_var
    )
    completion_slope = compute_slope(
        completion_elapsed_cov, prompt_elapsed_cov, prompt_var
    )
    intercept = (
        avg(elapsed) - prompt_slope * avg(prompt) - completion_slope * avg(completion)
    )
    coefficients = struct(
        intercept.alias("delay"),
        prompt_slope.alias("per_prompt"),
        completion_slope.alias("per_generated"),
    )
    return checkpoint(training_data.rollup("model").agg(coefficients.alias("line")))


def _with_prediction(calls: DataFrame, model_fits: DataFrame) -> DataFrame:
    global_coefficients = (
        model_fits.filter(col("model").isNull()).select("line").scalar()
    )
    coefficients = col("line")
    token_ms = coefficients["per_prompt"] * col("prompt_tokens") + coefficients[
        "per_generated"
    ] * col("completion_tokens")
    return (
        skew_aware_join(calls, model_fits, ["model"], ["completion_id"])
        .withColumn("line", coalesce(coefficients, global_coefficients))
        .filter(coefficients.isNotNull())
        .select(
            *calls.columns,
            greatest(F.round(coefficients["delay"] + token_ms, 3), lit(0.0)).alias(
                "predicted_ms"
            )
        )
    )
