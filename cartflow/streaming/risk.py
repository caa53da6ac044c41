"""Real-time abandonment risk scoring and one-time incentive offers for open carts."""

from dataclasses import replace
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cartflow.models.classifiers import predicts_abandonment, score
from cartflow.models.incentives import first_crossings
from cartflow.operators.features import session_features
from cartflow.operators.sessions import ROLLUP_INPUT_COLUMNS, build_session_snapshots
from cartflow.operators.skew import broadcast_if_small
from cartflow.runtime import materialize
from cartflow.sources.tables import INCENTIVE_OFFERS, OFFER_SESSIONS, SESSION_RISK
from cartflow.sources.upserts import UpsertTable
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming.runner import for_each_batch
from cartflow.streaming.sessions import changed_sessions
from cartflow.streaming.totals import merge_events


def maintain_session_risk(
    events: DataFrame,
    warehouse: Warehouse,
    model: PipelineModel,
    table_name: str = SESSION_RISK.name,
) -> DataStreamWriter:
    """Upsert risk scores for the cart sessions changed in each micro-batch, and delete sessions with a purchase.

    The table is pinned to one model, so a restart must use the same model. A new model requires its
    own table, which is backfilled from the start of the stream.
    """
    table = replace(SESSION_RISK, name=table_name)
    warehouse.pin(table, "model", model.uid)
    risk_table = UpsertTable(warehouse, table)

    def upsert_scores(sessions: DataFrame, batch_id: int) -> None:
        # A new session that already has a purchase was never written to the table, so it needs no delete.
        is_new_with_purchase = col("has_purchase") & (col("last_change") == "inserted")
        scored = score(
            model,
            session_features(
                sessions.filter(~is_new_with_purchase), "session_end", "has_purchase"
            ),
        )
        changes = scored.withColumns(
            {"at_risk": predicts_abandonment(), "is_deleted": col("has_purchase")}
        )
        risk_table.apply(changes, batch_id)

    return changed_sessions(events, warehouse, table, upsert_scores, "last_change")


def offer_incentives(
    events: DataFrame,
    warehouse: Warehouse,
    model: PipelineModel,
    threshold: float,
    coupon_from: float = 50.0,
    max_idle: timedelta | None = None,
) -> DataStreamWriter:
    """Emit one offer per open cart, at the first second its risk score reaches the threshold.

    Per-second session snapshots are built on top of the stored aggregates and scored, so in-order events produce the
    same offers as ``backtest_offers`` regardless of batch boundaries. Carts worth at least ``coupon_from`` get a
    coupon; the rest get a reminder. Offers are never duplicated or retracted; ``already_bought`` flags those that need
    not be sent because a purchase followed in the same batch. Snapshots older than ``max_idle`` relative to
    processing time are ignored, so a backlog does not produce stale offers.
    """
    incentive = when(col("cart_value_events") >= coupon_from, "coupon").otherwise(
        "reminder"
    )
    cutoff_time = None if max_idle is None else current_timestamp() - lit(max_idle)

    def write_offers(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        merged = merge_events(batch, warehouse, OFFER_SESSIONS, batch_id)
        snapshots = build_session_snapshots(
            batch, merged.first_met, merged.earlier, merged.layout
        )
        candidates = broadcast_if_small(
            first_crossings(snapshots, model, threshold, cutoff_time)
        )
        prior_offers = warehouse.read(INCENTIVE_OFFERS).filter(
            col("batch_id") < batch_id
        )
        offers = candidates.join(
            prior_offers.join(candidates, "session_id", "left_semi"),
            "session_id",
            "left_anti",
        )
        columns = {"incentive": incentive, "already_bought": col("bought_anyway")}
        warehouse.replace(
            INCENTIVE_OFFERS, offers.withColumns(columns), batch_id=batch_id
        )

    return for_each_batch(
        events.select(*ROLLUP_INPUT_COLUMNS), warehouse, INCENTIVE_OFFERS, write_offers
    )
