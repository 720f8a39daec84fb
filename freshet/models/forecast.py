"""Forecasting for daily count time series with shared weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from freshet.operators.grouping import summarize

# A series' level is its mean over the last LEVEL_WEEKS weeks. If the latest week differs by more
# than SHIFT_DEVIATIONS Poisson standard deviations, assume a level shift and use that week instead.
LEVEL_WEEKS = 4
SHIFT_DEVIATIONS = 3


def forecast_counts(
    history: DataFrame,
    series_col: str,
    first_day: date,
    last_day: date,
    days_ahead: int,
) -> DataFrame:
    """Return a `forecast` per series and `day` for the `days_ahead` days after `last_day`.

    `history` holds `demand` per series and `day`. Missing days count as zero demand, and only days
    from `first_day` to `last_day` are used. The weekday profile is pooled across all series because
    low-volume series are too noisy to estimate their own.
    """
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    num_weeks = min(len(days) // 7, LEVEL_WEEKS)
    if num_weeks == 0:
        raise ValueError("a forecast needs at least a week of history")
    train_df = history.where(f"day BETWEEN DATE '{first_day}' AND DATE '{last_day}'")

    totals = dict(summarize(train_df, ["weekday(day)"], "sum(demand)").collect())
    means = [
        totals.get(n, 0) / sum(day.weekday() == n for day in days) for n in range(7)
    ]
    profile = ", ".join(f"{mean / (sum(means) or 1)!r}D" for mean in means)

    age_days = f"datediff(DATE '{last_day}', day)"
    levels = summarize(
        train_df,
        [series_col],
        f"sum(IF({age_days} < {7 * num_weeks}, demand, 0)) / {num_weeks} AS usual",
        f"sum(IF({age_days} < 7, demand, 0)) AS recent",
    )
    weekly_level = (
        f"IF(abs(recent - usual) > {SHIFT_DEVIATIONS} * sqrt(usual), recent, usual)"
    )
    forecast_dates = f"sequence(date_add(DATE '{last_day}', 1), date_add(DATE '{last_day}', {days_ahead}))"
    return levels.selectExpr(
        series_col, f"{weekly_level} AS weekly", f"explode({forecast_dates}) AS day"
    ).selectExpr(
        series_col, "day", f"weekly * array({profile})[weekday(day)] AS forecast"
    )
