"""Models on Gold other than the anomaly detector: incidents, market regimes and volume."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.models import incidents, regimes, volume
from candlemill.models.evaluation import get_final_labels
from candlemill.plans.moments import CUTOFF
from candlemill.schemas import BAR_KEY
from candlemill.sources.archive import read_archive
from candlemill.sources.lakehouse import Lakehouse


def incident_classifier(
    spark: SparkSession, data_dir: str, score_from: datetime = CUTOFF
) -> DataFrame:
    """Train and save a model on labelled bars before ``score_from``, then score all bars from that time on."""
    labels = get_final_labels(read_archive(spark, data_dir, "bar_labels"))
    examples = incidents.compute_incident_features(_read_bars(spark, data_dir)).join(
        labels, list(BAR_KEY), "left"
    )
    is_training = F.col("window_start") < score_from
    model_table = Lakehouse.in_scratch(spark).table("incident_model")
    model_table.replace(
        incidents.fit_incident_model(
            examples.filter(is_training & F.isnotnull("label"))
        )
    )
    scored = incidents.with_incident_probability(
        examples.filter(~is_training), model_table.read()
    )
    return scored.select(*BAR_KEY, "label", "probability")


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol-hour to one of four market regimes, from calm to turbulent."""
    return regimes.with_regime(
        regimes.compute_hourly_features(_read_bars(spark, data_dir))
    )


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline minute volume by iteratively removing outliers until none remain."""
    return volume.compute_clipped_baseline(_read_bars(spark, data_dir))


def next_minute_volume_forecast(
    spark: SparkSession, data_dir: str, test_from: datetime = CUTOFF
) -> DataFrame:
    """Forecast next-minute volume per symbol and evaluate it against a naive last-value baseline."""
    return volume.forecast_next_minute(_read_bars(spark, data_dir), test_from)


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "gold_bars")
