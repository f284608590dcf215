"""A supervised classifier, shared by all symbols, that detects the first bar of a crash or spike."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import is_positive
from candlemill.operators.bars import filter_valid_bars, with_lookback
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import truncate_lineage

FEATURES = ("move", "move_surprise", "volume_surge")

BASELINE_MINUTES = 30

# Labels are scarce and noisy. A mostly L1 penalty drops any feature that is not clearly predictive.
_REGULARISATION = 0.02
_ABSOLUTE_SHARE = 0.9

# Round the fitted weights because nondeterministic task completion order affects their last digits.
_WEIGHT_DECIMALS = 6


def compute_incident_features(bars: DataFrame) -> DataFrame:
    """Compute scale-invariant features from each bar's latest version and a 30-minute lookback.

    ``move`` is the magnitude of the open-to-close return, ``move_surprise`` is its excess over the
    symbol's rolling mean, and ``volume_surge`` is the equivalent for volume. All are log-scaled so
    that a mispriced bar cannot dominate the fit.
    """
    blocks, window = with_lookback(
        filter_valid_bars(bars, "open", "close"), BASELINE_MINUTES
    )
    lookback = window.rangeBetween(-BASELINE_MINUTES, -1)
    move = F.log1p(100 * F.abs(F.log("close") - F.log("open")))
    log_volume = F.when(is_positive("total_volume"), F.log("total_volume"))
    feature_exprs = [
        move,
        move - F.avg(move).over(lookback),
        log_volume - F.avg(log_volume).over(lookback),
    ]
    features = blocks.withColumns(dict(zip(FEATURES, feature_exprs))).filter("is_own")
    return (
        features.withColumn("move_surprise", F.coalesce("move_surprise", "move"))
        .fillna(0.0, ["volume_surge"])
        .select(*BAR_KEY, *FEATURES)
    )


def fit_incident_model(labelled: DataFrame) -> DataFrame:
    """Fit a logistic regression and return one row with ``intercept`` and a weight per feature.

    If either class has no examples, all weights are zero, which gives every bar a probability of 0.5.
    """
    examples = truncate_lineage(
        labelled.select(F.col("label").cast("double"), *FEATURES)
    )
    n_examples, n_incidents = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    weights = _fit_weights(examples) if 0 < n_incidents < n_examples else {}
    rounded = {
        name: round(weights.get(name, 0.0), _WEIGHT_DECIMALS)
        for name in ("intercept", *FEATURES)
    }
    single_row = labelled.sparkSession.range(1, numPartitions=1)
    return single_row.select(
        *(F.lit(weight).alias(name) for name, weight in rounded.items())
    )


def _fit_weights(examples: DataFrame) -> dict[str, float]:
    vectors = examples.withColumn("features", array_to_vector(F.array(*FEATURES)))
    model = LogisticRegression(
        regParam=_REGULARISATION, elasticNetParam=_ABSOLUTE_SHARE
    ).fit(vectors)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }


def with_incident_probability(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``probability`` that each bar starts an incident."""
    weights = model.first()
    log_odds = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.lit(weights["intercept"])
    )
    return features.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
