"""Forecast daily rating volume from trend, weekly seasonality and yearly seasonality."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.models.linear import fit_linear
from cabinreel.operators.daily_series import fill_missing_days
from cabinreel.plans.anomalies.days import count_by_date
from cabinreel.plans.layers.silver import silver_ratings
from cabinreel.runtime.lineage import materialize

_DAYS_PER_YEAR = 365.25
_YEARLY_FOURIER_ORDER = 2

# Regularization keeps a coefficient near 0 until there is enough history to estimate it.
_WEEKDAY_PENALTY = 0.2
_GROWTH_PENALTY = 1.0
_SEASON_PENALTY = 20.0

# Clip residuals at this multiple of the median absolute error, about three standard deviations.
_SPIKE_LIMIT = 4.5


def forecast_last_days(
    df: DataFrame, horizon: int = 56, half_life_days: float = 500.0
) -> DataFrame:
    """Return the last `horizon` days with a `forecast_count` from a model fit on earlier days.

    `df` has one `rating_count` per `date`; missing dates count as 0. The model regresses the log
    count with exponentially decaying weights, then refits with spikes and outages clipped.
    """
    df = materialize(
        fill_missing_days(df, at_least=horizon).selectExpr(
            "*",
            "ln(1 + rating_count) AS level",
            f"datediff(date, max(date) OVER ()) + {horizon} AS day_no",
            f"greatest(pow(2, day_no / {half_life_days}D), 1e-12) AS weight",
        )
    )
    terms = _calendar_terms()
    penalties = {name: penalty for name, (_, penalty) in terms.items()}
    df = df.selectExpr(
        "*", *(f"double({expr}) AS {name}" for name, (expr, _) in terms.items())
    )
    train_df = df.filter("day_no <= 0")

    initial_fit = fit_linear(train_df, penalties, "level", "weight")
    residual = F.col("level") - initial_fit
    median_abs_error = F.percentile(F.abs(residual), 0.5, F.ceil(F.col("weight") * 1e6))
    clip_limit = _SPIKE_LIMIT * (train_df.agg(median_abs_error).first()[0] or 0.0)
    clipped = initial_fit + F.least(
        F.greatest(residual, F.lit(-clip_limit)), F.lit(clip_limit)
    )
    log_forecast = fit_linear(
        train_df.withColumn("level", clipped), penalties, "level", "weight"
    )

    # Correct retransformation bias: a log-scale fit underestimates the mean, more so on noisy data.
    observed_sum, fitted_sum = (
        F.sum(F.col("weight") * F.exp(x)) for x in (clipped, log_forecast)
    )
    log_forecast += train_df.agg(F.ln(observed_sum / fitted_sum)).first()[0] or 0.0
    forecast = F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("forecast_count")
    return df.filter("day_no > 0").select("date", "rating_count", forecast)


def _calendar_terms() -> dict[str, tuple[str, float]]:
    """Map each regression term to its SQL expression and regularization penalty."""
    terms = {
        f"weekday_{day}": (f"weekday(date) = {day}", _WEEKDAY_PENALTY)
        for day in range(7)
    }
    terms["years"] = f"day_no / {_DAYS_PER_YEAR}D", _GROWTH_PENALTY
    for harmonic, trig_func in product(
        range(1, _YEARLY_FOURIER_ORDER + 1), ("sin", "cos")
    ):
        angle = f"2 * pi() * {harmonic} * day_no / {_DAYS_PER_YEAR}D"
        terms[f"{trig_func}_{harmonic}"] = f"{trig_func}({angle})", _SEASON_PENALTY
    return terms


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast daily counts for the last eight weeks as an alerting baseline."""
    return forecast_last_days(count_by_date(silver_ratings(spark, data_dir)))
