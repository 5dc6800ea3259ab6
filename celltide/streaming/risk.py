"""Compute risk scores for streaming hourly rows, which may arrive out of order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltide.operators.features import SHORT_SPAN, six_hour_features
from celltide.operators.models import RiskModel
from celltide.operators.risk import risk_scores
from celltide.operators.series import get_recent_rows
from celltide.plans.scratch import materialize
from celltide.schemas import FEATURE_KEY
from celltide.sources import tables
from celltide.sources.lake import Lake, Release, Snapshot, rebalance_by_date
from celltide.streaming.runner import publish_batches

# Number of preceding rows a score depends on: the rest of its own window plus the previous window.
LOOK_BACK_ROWS = 2 * SHORT_SPAN - 1


def start_risk_stream(
    lake: Lake, hourly: DataFrame, model: RiskModel, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that scores each hourly row and rescores the cell's subsequent rows when a row arrives late.

    Only changed scores are written. A late row with no activity can push the last active hour out of a later row's
    window, in which case that row's score is retracted.
    """

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        upserted_df = release.revise(tables.LIVE_HISTORY, batch_df)
        changed_cells = materialize(
            upserted_df.groupBy("grid_id").agg(F.min("ts").alias("changed_from"))
        )
        if (
            first_date := changed_cells.agg(F.min(F.to_date("changed_from"))).first()[0]
        ) is None:
            return

        def filter_affected_scores(scores: DataFrame) -> DataFrame:
            return (
                scores.join(changed_cells, "grid_id")
                .filter("feature_timestamp >= changed_from")
                .drop("changed_from")
            )

        new_scores = filter_affected_scores(
            risk_scores(
                six_hour_features(
                    _read_scoring_context(release, changed_cells, first_date)
                ),
                model,
            )
        )
        dates = [day for day in release.dates(tables.LIVE_RISK) if day >= first_date]
        existing_scores = filter_affected_scores(
            release.read(tables.LIVE_RISK, dates).select(
                *FEATURE_KEY, F.col("risk_score").alias("was")
            )
        )
        changed_scores = new_scores.join(existing_scores, FEATURE_KEY, "full").filter(
            ~F.equal_null("risk_score", "was")
        )
        revisions = changed_scores.withColumn("withdrawn", F.isnull("risk_score"))
        release.revise(tables.LIVE_RISK, rebalance_by_date(tables.LIVE_RISK, revisions))

    return publish_batches(lake, "live_risk", hourly, apply_batch, interval)


def _read_scoring_context(
    snapshot: Snapshot, changed_cells: DataFrame, first_date: date
) -> DataFrame:
    """Read each changed cell's rows from its earliest change onward, plus the lookback rows needed to score them.

    One day of lookback is almost always enough. Older partitions are read only for cells with too few rows because of
    a data gap or a short history.
    """
    stored_dates = snapshot.dates(tables.LIVE_HISTORY)
    older_dates = [day for day in stored_dates if day < first_date - timedelta(days=1)]
    recent_df = snapshot.read(
        tables.LIVE_HISTORY, stored_dates[len(older_dates) :]
    ).join(changed_cells, "grid_id")
    if older_dates:
        lookback_count = F.count_if(F.col("ts") < F.col("changed_from")).alias(
            "earlier_rows"
        )
        cells_needing_history = materialize(
            recent_df.groupBy("grid_id")
            .agg(lookback_count)
            .filter(F.col("earlier_rows") < LOOK_BACK_ROWS)
        )
        if not cells_needing_history.isEmpty():
            older_df = snapshot.read(tables.LIVE_HISTORY, older_dates).join(
                cells_needing_history, "grid_id", "left_semi"
            )
            return recent_df.drop("changed_from").unionByName(
                get_recent_rows(older_df, LOOK_BACK_ROWS).drop("age")
            )
    return recent_df.drop("changed_from")
