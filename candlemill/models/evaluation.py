"""Out-of-sample evaluation of the anomaly detector."""

from collections.abc import Iterator
from datetime import date, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions import trees
from candlemill.functions.clock import utc_date
from candlemill.functions.numbers import is_finite
from candlemill.models import forest
from candlemill.models.forest import FEATURES, bar_features, detect, score_cut
from candlemill.operators.bars import filter_valid_bars
from candlemill.operators.skew import Lookup, repartition_and_group
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import truncate_lineage


def get_final_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_incident`` value for each labelled bar as ``label``."""
    latest_label = F.max_by("is_incident", F.struct("reviewed_at", "label_id"))
    return (
        labels.filter(F.isnotnull("is_incident"))
        .groupBy(*BAR_KEY)
        .agg(latest_label.alias("label"))
    )


def evaluate_holdout(
    bars: DataFrame, labels: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Compute per-symbol precision and recall on the labelled bars in the holdout period."""
    is_training = F.col("window_start") < holdout_start
    holdout = detect(_compute_finite_features(bars), is_training).filter(~is_training)
    label = F.col("label")
    is_anomaly = F.col("is_anomaly")
    true_positives = F.count_if(is_anomaly & label)
    return (
        holdout.join(get_final_labels(labels), list(BAR_KEY))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_labelled"),
            F.count_if(label).alias("n_incidents"),
            true_positives.alias("true_positives"),
            F.count_if(is_anomaly & ~label).alias("false_positives"),
            F.try_divide(true_positives, F.count_if(is_anomaly)).alias("precision"),
            F.try_divide(true_positives, F.count_if(label)).alias("recall"),
        )
    )


def evaluate_walk_forward(bars: DataFrame, since: date | None = None) -> DataFrame:
    """Summarise anomaly scores per symbol and UTC date, using a forest fitted on all earlier days.

    Each date's threshold requires rescoring its full history with that date's forest, so the cost grows
    with the number of dates. Bars are shuffled only once, because each shard fits the forests for all
    dates sequentially. Daily jobs pass ``since`` to evaluate only new dates.
    """
    features = _compute_finite_features(bars).withColumn(
        "own_date", utc_date("window_start")
    )
    window = Window.partitionBy("symbol")
    counts = features.groupBy("symbol", "own_date").count()
    sizes = F.sum("count").over(window.orderBy("own_date")), forest.shards_for(
        F.sum("count").over(window)
    )
    days = Lookup(
        counts.withColumns(dict(zip(("n_so_far", "n_shards"), sizes))),
        ["symbol", "own_date"],
    )

    # The history only grows, so a bar that no tree can sample the next day cannot be sampled later either.
    in_pool = forest.may_be_sampled(F.col("n_so_far"))
    with_pool_flag = forest.with_lots(days.join_to(features)).withColumn(
        "in_pool", in_pool
    )
    eval_days = (
        days.rows if since is None else days.rows.filter(F.col("own_date") >= since)
    )
    shard_dates = eval_days.filter(
        F.col("n_so_far") - F.col("count") >= forest.MIN_BARS_TO_FIT
    ).select(
        "symbol",
        F.explode(forest.all_shards()).alias("shard"),
        F.col("own_date").alias("bar_date"),
    )
    required_cols = [
        "symbol",
        "shard",
        "own_date",
        "seed",
        "lot",
        "in_pool",
        "is_own",
        *FEATURES,
    ]
    shards = forest.in_shards(with_pool_flag).select(required_cols)
    fit_forest = forest.forest_grower()

    def score_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).combine_chunks()
        for day in shard["bar_date"].drop_null():
            model = fit_forest(
                shard.filter(pc.field("in_pool") & (pc.field("own_date") < day))
            )
            to_score = shard.filter(pc.field("is_own") & (pc.field("own_date") <= day))
            scores = trees.score(model, to_score.select(FEATURES))
            columns = [
                to_score["symbol"],
                to_score["own_date"],
                pa.repeat(day, len(to_score)),
                scores,
            ]
            yield from pa.table(
                columns, ["symbol", "own_date", "bar_date", "score"]
            ).to_batches()

    is_training = F.col("own_date") < F.col("bar_date")
    test_score = F.when(~is_training, F.col("score"))
    return (
        repartition_and_group(
            shards.unionByName(shard_dates, allowMissingColumns=True), "symbol", "shard"
        )
        .applyInArrow(
            score_shard, "symbol string, own_date date, bar_date date, score double"
        )
        .groupBy("symbol", "bar_date")
        .agg(
            F.count_if(is_training).alias("n_train"),
            F.count(test_score).alias("n_scored"),
            score_cut(F.when(is_training, F.col("score"))),
            F.avg(test_score).alias("mean_score"),
            # The list is bounded: at most one score per minute of the day.
            F.collect_list(test_score).alias("scores"),
        )
        .withColumn(
            "n_flagged",
            F.size(F.filter("scores", lambda score: score > F.col("cut"))).cast("long"),
        )
        .drop("scores")
    )


def _compute_finite_features(bars: DataFrame) -> DataFrame:
    return truncate_lineage(
        bar_features(filter_valid_bars(bars)).filter(is_finite(*FEATURES)).drop("price")
    )
