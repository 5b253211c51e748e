"""Yield time-series jobs: stationarity, autocorrelation, ARIMA and
residual diagnostics, for every state's series at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.operators import residuals, timeseries as ts
from harvestgrid.plans.study import DEFAULT_ITEM
from harvestgrid.plans.survey_jobs import yield_series
from harvestgrid.sources.store import StageStore
from harvestgrid.sources.tables import StudyTables

KEYS = ["state"]
DEFAULT_ORDER = (0, 1, 1)


def state_series(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                 log: bool = True) -> DataFrame:
    """(state, time, x, raw) for states with at least 10 annual points."""
    return ts.prepare_series(yield_series(spark, root, item), KEYS, "time", "value", log=log)


def yield_adf_test(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                   log: bool = True) -> DataFrame:
    return ts.adf_test(state_series(spark, root, item, log), KEYS)


def yield_kpss_test(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                    log: bool = True) -> DataFrame:
    return ts.kpss_test(state_series(spark, root, item, log), KEYS)


def yield_acf(spark: SparkSession, root: str, item: str = DEFAULT_ITEM, log: bool = True,
              max_lag: int = 15) -> DataFrame:
    return ts.acf(state_series(spark, root, item, log), KEYS, max_lag).select(
        "state", "lag", "acf", "band")


def yield_pacf(spark: SparkSession, root: str, item: str = DEFAULT_ITEM, log: bool = True,
               max_lag: int = 15) -> DataFrame:
    a = ts.acf(state_series(spark, root, item, log), KEYS, max_lag)
    return ts.pacf(a, KEYS, max_lag)


def arima_fit(spark: SparkSession, root: str, item: str = DEFAULT_ITEM, order=DEFAULT_ORDER,
              drift: bool = False, log: bool = True) -> DataFrame:
    """Parameter table per state, written under the workspace."""
    t = StudyTables(spark, root)
    store = StageStore(spark, "arima_fit", [t.path("crop_survey")],
                       {"item": item, "order": order, "drift": drift, "log": log})
    return store.stage("parameters", lambda: ts.arima_parameters(
        state_series(spark, root, item, log), KEYS, order, drift))


def arima_coefficient_tests(spark: SparkSession, root: str, item: str = DEFAULT_ITEM, order=DEFAULT_ORDER,
                            drift: bool = False, log: bool = True) -> DataFrame:
    """Standard errors, significance and intervals of each state's coefficients."""
    return ts.coefficient_tests(state_series(spark, root, item, log), KEYS, order, drift)


def arima_forecast(spark: SparkSession, root: str, item: str = DEFAULT_ITEM, order=DEFAULT_ORDER,
                   drift: bool = False, log: bool = True, steps: int = 25) -> DataFrame:
    return ts.arima_forecast(state_series(spark, root, item, log), KEYS, order, drift, steps)


def arima_one_step_predictions(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                               order=DEFAULT_ORDER, drift: bool = False,
                               log: bool = True) -> DataFrame:
    return ts.arima_one_step(state_series(spark, root, item, log), KEYS, order, drift)


def arima_dynamic_predictions(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                              order=DEFAULT_ORDER, drift: bool = False, log: bool = True,
                              start=None) -> DataFrame:
    return ts.arima_dynamic(state_series(spark, root, item, log), KEYS, order, drift, start)


def arima_holdout_forecast(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                           order=DEFAULT_ORDER, drift: bool = False, log: bool = True) -> DataFrame:
    return ts.arima_holdout(state_series(spark, root, item, log), KEYS, order, drift)


def arima_walk_forward(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                       order=DEFAULT_ORDER, drift: bool = False, log: bool = True) -> DataFrame:
    return ts.arima_walk_forward(state_series(spark, root, item, log), KEYS, order, drift)


def arima_order_search(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                       log: bool = True) -> DataFrame:
    return ts.arima_order_search(state_series(spark, root, item, log), KEYS)


def model_residuals(spark: SparkSession, root: str, item: str = DEFAULT_ITEM,
                    order=DEFAULT_ORDER, log: bool = True) -> DataFrame:
    """Residuals of the one-step predictions, written once per input and
    order so that every residual test reads the same fitted table."""
    t = StudyTables(spark, root)
    store = StageStore(spark, "arima_residuals", [t.path("crop_survey")],
                       {"item": item, "order": order, "log": log})
    return store.stage("residuals", lambda: arima_one_step_predictions(
        spark, root, item, order, False, log).select("state", "time", "residual"))


def residual_ljung_box(spark: SparkSession, root: str, lags: int = 10) -> DataFrame:
    return residuals.ljung_box(model_residuals(spark, root), KEYS, lags)


def residual_jarque_bera(spark: SparkSession, root: str) -> DataFrame:
    return residuals.jarque_bera(model_residuals(spark, root), KEYS)


def residual_shapiro_wilk(spark: SparkSession, root: str) -> DataFrame:
    return residuals.shapiro_wilk(model_residuals(spark, root), KEYS)


def residual_anderson_darling(spark: SparkSession, root: str) -> DataFrame:
    return residuals.anderson_darling(model_residuals(spark, root), KEYS)


def residual_qq_points(spark: SparkSession, root: str) -> DataFrame:
    return residuals.qq_points(model_residuals(spark, root), KEYS)


def residual_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return residuals.histogram(model_residuals(spark, root), KEYS, bins)


def residual_kernel_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    return residuals.kernel_density(model_residuals(spark, root), KEYS, points)
