"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` plus keyword parameters with
production defaults; ``tables_dir`` holds ``shipments.parquet``,
``rating_history.parquet``, ``rating_log.parquet`` and
``shipment_drops.parquet``.  Jobs that publish tables write under
``store_root`` (default: a fresh folder under the session's
``spark.checkpoint.dir``) and return what they published, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo import schemas
from kredo.config import RunConfig, ScoreConfig
from kredo.operators import activity, approx, companies, features as feat, history as hist, log_analytics as logs
from kredo.operators import outcomes, quality, reports, return_risk, scoring, series, shipments as ship
from kredo.plans import backfill as bf
from kredo.plans import erasure, shipment_tables
from kredo.plans.daily_run import RatingStore, run_day
from kredo.plans.incremental import RatingState
from kredo.session import cut_lineage, scratch_path
from kredo.sources import drops, text
from kredo.sources.snapshots import SnapshotTable, is_folder
from kredo.sources.tables import read_drops, read_history, read_shipments, table_path
from kredo.streaming import closed_days as s_closed
from kredo.streaming import drop_ingest as s_drops
from kredo.streaming import latest_rating as s_latest
from kredo.streaming import shipment_state as s_ship



def _cfg(as_of: dt.date | None, run_ts: dt.datetime | None = None) -> RunConfig:
    return RunConfig(as_of=as_of or RunConfig().as_of, run_ts=run_ts)


def shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shipments(spark, table_path(tables_dir, "shipments"))


def rating_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_history(spark, table_path(tables_dir, "rating_history"))


def rating_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_history(spark, table_path(tables_dir, "rating_log"))


def _store(spark: SparkSession, store_root: str | None, name: str) -> RatingStore:
    return RatingStore(spark, store_root or scratch_path(spark, name))


# -- shipments ---------------------------------------------------------------

def shipments_current(spark, tables_dir, store_root=None, as_of=None):
    """Collapse loaded versions to one current row per shipment and publish the table."""
    root = store_root or scratch_path(spark, "shipments-current")
    table, version = shipment_tables.publish_current_shipments(
        spark, shipments(spark, tables_dir), root, (as_of or RunConfig().as_of).isoformat()
    )
    return table.read(version, schemas.SHIPMENTS).select(*schemas.SHIPMENT_COLUMNS)


def shipments_scan(spark, tables_dir):
    """The shipment report, every loaded version, read with its declared schema."""
    return shipments(spark, tables_dir)


def recent_window(spark, tables_dir, as_of=None):
    return ship.recent_window(shipments(spark, tables_dir), _cfg(as_of))


def prior_window(spark, tables_dir, as_of=None):
    return ship.prior_window(shipments(spark, tables_dir), _cfg(as_of))


def eligible_shipments(spark, tables_dir, as_of=None):
    return ship.eligible_shipments(shipments(spark, tables_dir), _cfg(as_of))


def active_cohort(spark, tables_dir, as_of=None):
    return ship.active_cohort(shipments(spark, tables_dir), _cfg(as_of))


def shipment_versions(spark, tables_dir):
    return quality.shipment_versions(shipments(spark, tables_dir))


def shipment_column_profile(spark, tables_dir):
    return quality.shipment_column_profile(shipments(spark, tables_dir))


def late_loaded_shipments(spark, tables_dir, lag_days=1):
    return quality.late_loaded_shipments(shipments(spark, tables_dir), lag_days)


def phone_spelling_groups(spark, tables_dir):
    return quality.phone_spelling_groups(shipments(spark, tables_dir))


def daily_shipment_counts(spark, tables_dir):
    return series.daily_shipment_counts(shipments(spark, tables_dir))


def company_recent_reach(spark, tables_dir, as_of=None):
    return series.company_recent_reach(shipments(spark, tables_dir), _cfg(as_of))


def company_return_shift(spark, tables_dir, min_side=30):
    return companies.company_return_shift(shipments(spark, tables_dir), min_side)


def shared_buyer_companies(spark, tables_dir, min_similarity=0.2, min_shared=5):
    return companies.shared_buyer_companies(shipments(spark, tables_dir), min_similarity, min_shared)


def shipment_subtotals(spark, tables_dir):
    return series.shipment_subtotals(shipments(spark, tables_dir))


def top_recent_customers(spark, tables_dir, as_of=None, k=100):
    return series.top_recent_customers(shipments(spark, tables_dir), _cfg(as_of), k)


def heavy_hitter_customers(spark, tables_dir, share=0.01):
    return approx.heavy_hitter_customers(shipments(spark, tables_dir), share)


def approx_active_customers(spark, tables_dir, as_of=None):
    return approx.approx_active_customers(shipments(spark, tables_dir), _cfg(as_of))


def approx_company_counts(spark, tables_dir, as_of=None):
    return approx.approx_company_counts(shipments(spark, tables_dir), _cfg(as_of))


# -- drop files --------------------------------------------------------------

def shipment_drop_ingest(spark, tables_dir, out_dir=None):
    """Parse landed files; publish valid rows, quarantine and per-file counts; return valid rows."""
    out = out_dir or scratch_path(spark, "drop-ingest")
    return drops.publish_ingest(read_drops(spark, table_path(tables_dir, "shipment_drops")), out)["valid"]


def shipments_drop_merge(spark, tables_dir, store_root=None, load_ts=shipment_tables.DEFAULT_LOAD_TS):
    """Upsert valid landed lines into the current shipments; publish a new table version."""
    valid = drops.shipment_drop_ingest(read_drops(spark, table_path(tables_dir, "shipment_drops")))
    root = store_root or scratch_path(spark, "drop-merge")
    return shipment_tables.publish_merge(spark, shipments(spark, tables_dir), valid, root, load_ts)


# -- activity and features ---------------------------------------------------

def recent_activity(spark, tables_dir, as_of=None):
    return activity.recent_activity(shipments(spark, tables_dir), _cfg(as_of))


def lifetime_value(spark, tables_dir, as_of=None):
    return activity.lifetime_value(shipments(spark, tables_dir), _cfg(as_of))


def prior_activity(spark, tables_dir, as_of=None):
    return activity.prior_activity(shipments(spark, tables_dir), _cfg(as_of))


def prior_lifetime_value(spark, tables_dir, as_of=None):
    return activity.prior_lifetime_value(shipments(spark, tables_dir), _cfg(as_of))


def customer_daily_activity(spark, tables_dir):
    return activity.customer_daily_activity(shipments(spark, tables_dir))


def buyer_active_spells(spark, tables_dir, gap_days=30):
    return activity.buyer_active_spells(shipments(spark, tables_dir), gap_days)


def latest_active_days(spark, tables_dir, as_of=None):
    return activity.latest_active_days(shipments(spark, tables_dir), _cfg(as_of))


def distinct_active_days(spark, tables_dir, as_of=None):
    return activity.distinct_active_days(shipments(spark, tables_dir), _cfg(as_of))


def active_day_rank(spark, tables_dir, as_of=None):
    return activity.active_day_rank(shipments(spark, tables_dir), _cfg(as_of))


def distinct_companies(spark, tables_dir, as_of=None):
    return activity.distinct_companies(shipments(spark, tables_dir), _cfg(as_of))


def flag_counts(spark, tables_dir, as_of=None):
    return activity.flag_counts(shipments(spark, tables_dir), _cfg(as_of))


def recent_recency(spark, tables_dir, as_of=None):
    return activity.recent_recency(shipments(spark, tables_dir), _cfg(as_of))


def prior_recency(spark, tables_dir, as_of=None):
    return activity.prior_recency(shipments(spark, tables_dir), _cfg(as_of))


def customer_features(spark, tables_dir, as_of=None, run_ts=None, store_root=None):
    """Build the feature table for ``as_of`` and publish it as that day's feature table."""
    cfg = _cfg(as_of, run_ts)
    table = SnapshotTable(spark, store_root or scratch_path(spark, "features"), "features")
    version = table.publish(feat.customer_features(shipments(spark, tables_dir), cfg), cfg.as_of.isoformat())
    return table.read(version, schemas.FEATURES).select(*schemas.FEATURE_COLUMNS)


def customer_ratings(spark, tables_dir, as_of=None, run_ts=None, store_root=None):
    """Score every recently active buyer; the scored table is published once for the day."""
    cfg = _cfg(as_of, run_ts)
    table = SnapshotTable(spark, store_root or scratch_path(spark, "ratings"), "ratings")
    version = table.publish(scoring.customer_ratings(shipments(spark, tables_dir), cfg), cfg.as_of.isoformat())
    return table.read(version, schemas.RATINGS).select(*schemas.RATING_COLUMNS)


def customer_tenure_ratios(spark, tables_dir, as_of=None):
    return scoring.customer_tenure_ratios(shipments(spark, tables_dir), _cfg(as_of))


def volume_segments(spark, tables_dir, as_of=None):
    return scoring.volume_segments(shipments(spark, tables_dir), _cfg(as_of))


def ratings_projection(spark, tables_dir, as_of=None):
    """Today's scored buyers in the 34 stored columns."""
    return _batch(spark, tables_dir, _cfg(as_of))


def scoring_factors(spark, tables_dir, as_of=None):
    return scoring.scoring_factors(shipments(spark, tables_dir), _cfg(as_of))


def score_breakdown(spark, tables_dir, as_of=None):
    return scoring.score_breakdown(shipments(spark, tables_dir), _cfg(as_of))


def horizon_scores(spark, tables_dir, as_of=None):
    return scoring.horizon_scores(shipments(spark, tables_dir), _cfg(as_of))


def final_rating(spark, tables_dir, as_of=None):
    return scoring.final_rating(shipments(spark, tables_dir), _cfg(as_of))


def rating_override_audit(spark, tables_dir, as_of=None):
    return scoring.rating_override_audit(shipments(spark, tables_dir), _cfg(as_of))


def benefit_limit(spark, tables_dir, as_of=None):
    return scoring.benefit_limit(shipments(spark, tables_dir), _cfg(as_of))


def limit_tier_counts(spark, tables_dir, as_of=None):
    return reports.limit_tier_counts(_scored(spark, tables_dir, _cfg(as_of), cut=True))


def ratings_text_export(spark, tables_dir, as_of=None, out_dir=None):
    """Export the scored table as pipe-delimited text and read it back with its schema."""
    out = out_dir or scratch_path(spark, "ratings-text")
    text.write_delimited(scoring.customer_ratings(shipments(spark, tables_dir), _cfg(as_of)), out)
    return text.read_delimited(spark, out, schemas.RATINGS)


# -- what ratings mean afterwards --------------------------------------------

def company_buyer_quality(spark, tables_dir, as_of=None):
    return outcomes.company_buyer_quality(shipments(spark, tables_dir), _cfg(as_of))


def rating_outcome_check(spark, tables_dir, day=dt.date(2024, 7, 31)):
    return outcomes.rating_outcome_check(shipments(spark, tables_dir), day)


def rating_restatement(spark, tables_dir, day=dt.date(2024, 7, 31)):
    return outcomes.rating_restatement(shipments(spark, tables_dir), day)


def split_buyer_exposure(spark, tables_dir, as_of=None):
    return outcomes.split_buyer_exposure(shipments(spark, tables_dir), _cfg(as_of))


def shipment_rating_in_force(spark, tables_dir):
    return outcomes.shipment_rating_in_force(shipments(spark, tables_dir), rating_log_table(spark, tables_dir))


def scorecard_drift(spark, tables_dir, as_of=None, base_day=dt.date(2024, 5, 31)):
    return outcomes.scorecard_drift(shipments(spark, tables_dir), _cfg(as_of), base_day)


def return_risk_model(spark, tables_dir, as_of=None):
    return return_risk.return_risk(shipments(spark, tables_dir), _cfg(as_of))


def return_risk_check(spark, tables_dir, as_of=None):
    return return_risk.return_risk_check(shipments(spark, tables_dir), _cfg(as_of))


# -- history and log ---------------------------------------------------------

def _scored(spark, tables_dir, cfg: RunConfig, cut: bool = False) -> DataFrame:
    """Today's scored buyers.

    With ``cut`` they are checkpointed, for jobs that read them twice or
    filter and group on the derived labels (bins, categories, tiers).
    """
    scored = scoring.customer_ratings(shipments(spark, tables_dir), cfg)
    return cut_lineage(scored) if cut else scored


def _batch(spark, tables_dir, cfg: RunConfig, cut: bool = False) -> DataFrame:
    return hist.to_history_rows(_scored(spark, tables_dir, cfg, cut))


def previous_snapshot(spark, tables_dir):
    return hist.previous_snapshot(rating_history_table(spark, tables_dir))


def history_survivors(spark, tables_dir, as_of=None):
    cfg = _cfg(as_of)
    return hist.history_survivors(rating_history_table(spark, tables_dir), _batch(spark, tables_dir, cfg))


def current_history(spark, tables_dir, as_of=None) -> DataFrame:
    """The history a daily run for ``as_of`` returns, computed without publishing."""
    return hist.history_upsert(rating_history_table(spark, tables_dir), _batch(spark, tables_dir, _cfg(as_of), cut=True))


def history_upsert(spark, tables_dir, as_of=None, store_root=None):
    """Upsert today's batch and publish the result as a new complete history snapshot."""
    cfg = _cfg(as_of)
    table = SnapshotTable(spark, store_root or scratch_path(spark, "history"), "history")
    version = table.publish(current_history(spark, tables_dir, as_of), cfg.as_of.isoformat())
    return table.read(version, schemas.HISTORY).select(*schemas.HISTORY_COLUMNS)


def log_append(spark, tables_dir, as_of=None, store_root=None):
    """Append today's batch to the log, filed by stamp day; nothing expires."""
    store = _store(spark, store_root, "log")
    store.start_log(rating_log_table(spark, tables_dir))
    store.append_log(_batch(spark, tables_dir, _cfg(as_of)), "appended")
    return store.read_log()


def log_retention(spark, tables_dir, as_of=None, store_root=None):
    """Publish the log, filed by stamp day, without the days before ``as_of - 15``."""
    store = _store(spark, store_root, "log")
    return store.append_log(hist.log_retention(rating_log_table(spark, tables_dir), _cfg(as_of)), "retained")


def log_daily_changes(spark, tables_dir, as_of=None, store_root=None):
    """Add today's batch to the stored log, let old days expire, and return just these changes.

    A new store takes over the given log first; after that a run writes its own rows only.
    """
    cfg = _cfg(as_of)
    store = _store(spark, store_root, "log-changes")
    store.start_log(rating_log_table(spark, tables_dir))
    before = store.read_log(cfg)
    return hist.log_daily_changes(before, store.append_log(_batch(spark, tables_dir, cfg), cfg.as_of.isoformat()), cfg)


def history_rebuild_from_log(spark, tables_dir, store_root=None):
    """Rebuild the latest-rating table from the log and publish it as a new snapshot."""
    table = SnapshotTable(spark, store_root or scratch_path(spark, "rebuild"), "history")
    rebuilt = hist.history_rebuild_from_log(rating_log_table(spark, tables_dir))
    version = table.publish(rebuilt, "rebuilt")
    return table.read(version, schemas.HISTORY).select(*schemas.HISTORY_COLUMNS)


def rating_pairs(spark, tables_dir, as_of=None):
    before = rating_history_table(spark, tables_dir)
    return hist.rating_pairs(hist.previous_snapshot(before), current_history(spark, tables_dir, as_of))


# -- daily run, reruns and backfills -----------------------------------------

def daily_rating_run(spark, tables_dir, as_of=None, run_ts=None, store_root=None):
    """Run one day end to end, seeded from the given tables; return the new history."""
    store = _store(spark, store_root, "daily-run")
    result = run_day(
        spark,
        shipments(spark, tables_dir),
        store,
        _cfg(as_of, run_ts),
        ScoreConfig(),
        rating_history_table(spark, tables_dir),
        rating_log_table(spark, tables_dir),
    )
    return result.history


def first_rating_run(spark, tables_dir, as_of=None, run_ts=None, store_root=None):
    """Run the first day, without a history or a log; return the new history and leave both in the store."""
    store = _store(spark, store_root, "first-run")
    return run_day(spark, shipments(spark, tables_dir), store, _cfg(as_of, run_ts), ScoreConfig(), None, None).history


def landed_files_rating_run(spark, tables_dir, as_of=dt.date(2024, 9, 6), load_ts=shipment_tables.DEFAULT_LOAD_TS, store_root=None):
    """Ingest landed files, merge them into the shipments, and run the day on the merged table; return the new history."""
    root = store_root or scratch_path(spark, "landed-run")
    valid = shipment_drop_ingest(spark, tables_dir)
    merged = shipment_tables.publish_merge(spark, shipments(spark, tables_dir), valid, root, load_ts)
    before = rating_history_table(spark, tables_dir), rating_log_table(spark, tables_dir)
    return run_day(spark, merged, RatingStore(spark, root), _cfg(as_of), ScoreConfig(), *before).history


def incremental_ratings(spark, tables_dir, as_of=None, store_root=None):
    """Rate the buyers of ``as_of`` from the state that the run before left and the rows loaded since.

    A new store first takes in what was loaded before ``as_of``.
    """
    cfg = _cfg(as_of)
    state = RatingState(spark, store_root or scratch_path(spark, "rating-state"), cfg)
    loaded, since = shipments(spark, tables_dir), F.lit(dt.datetime.combine(cfg.as_of, dt.time())).cast("timestamp_ntz")
    if not state.segments():
        state.update(loaded.where(F.col("updated_at") < since), (cfg.as_of - dt.timedelta(days=1)).isoformat())
    state.update(loaded.where(F.col("updated_at") >= since), cfg.as_of.isoformat())
    return scoring.ratings_from_features(cut_lineage(state.features()), cfg)


def daily_run_rerun(spark, tables_dir, as_of=None, run_ts=None, store_root=None):
    """Run a day, then run it again on the same store; return the rerun's history."""
    store = _store(spark, store_root, "rerun")
    args = (shipments(spark, tables_dir), store, _cfg(as_of, run_ts), ScoreConfig(),
            rating_history_table(spark, tables_dir), rating_log_table(spark, tables_dir))
    run_day(spark, *args)
    return run_day(spark, *args).history


def rating_backfill(spark, tables_dir, first_day=dt.date(2024, 8, 25), last_day=dt.date(2024, 8, 31), store_root=None):
    """Replay the daily run from ``first_day`` to ``last_day``; return the final history."""
    store = _store(spark, store_root, "backfill")
    result = bf.rating_backfill(
        spark,
        shipments(spark, tables_dir),
        store,
        first_day,
        last_day,
        RunConfig(),
        ScoreConfig(),
        rating_history_table(spark, tables_dir),
        rating_log_table(spark, tables_dir),
    )
    return result.history


def buyer_erasure(spark, tables_dir, phone_numbers=erasure.DEFAULT_NUMBERS, store_root=None):
    """Write all four tables without the buyers of these numbers; return what was removed from each."""
    tables = {
        "shipments": shipments(spark, tables_dir),
        "rating_history": rating_history_table(spark, tables_dir),
        "rating_log": rating_log_table(spark, tables_dir),
        "shipment_drops": read_drops(spark, table_path(tables_dir, "shipment_drops")),
    }
    return erasure.erase_buyers(spark, tables, phone_numbers, store_root or scratch_path(spark, "erased"))


# -- reports -----------------------------------------------------------------

def customer_counts(spark, tables_dir, as_of=None):
    """Both counts from one feature table: the shipments are read and aggregated once."""
    cfg = _cfg(as_of)
    features = cut_lineage(feat.customer_features(shipments(spark, tables_dir), cfg))
    rated = features.where("customer_phone is not null").select("customer_phone")
    survivors = hist.history_survivors(rating_history_table(spark, tables_dir), rated)
    return reports.customer_counts(features, survivors.select("customer_phone").unionByName(rated))


def rating_histogram(spark, tables_dir, as_of=None):
    return reports.rating_histogram(current_history(spark, tables_dir, as_of))


def transition_counts(spark, tables_dir, as_of=None):
    return reports.transition_counts(reports.bin_moves(rating_pairs(spark, tables_dir, as_of)))


def transition_percent(spark, tables_dir, as_of=None):
    return reports.transition_percent(reports.bin_moves(rating_pairs(spark, tables_dir, as_of)))


def missing_ratings(spark, tables_dir, as_of=None):
    return reports.missing_ratings(current_history(spark, tables_dir, as_of))


def rating_swings(spark, tables_dir, as_of=None):
    return reports.rating_swings(reports.bin_moves(rating_pairs(spark, tables_dir, as_of)))


def rating_category_counts(spark, tables_dir, as_of=None):
    return reports.rating_category_counts(current_history(spark, tables_dir, as_of))


def new_rated_customers(spark, tables_dir, as_of=None):
    ratings = _scored(spark, tables_dir, _cfg(as_of))
    return reports.new_rated_customers(ratings, rating_history_table(spark, tables_dir))


def lapsed_customers(spark, tables_dir, as_of=None):
    return reports.lapsed_customers(history_survivors(spark, tables_dir, as_of), _cfg(as_of))


def rating_change_report(spark, tables_dir, as_of=None, run_ts=None, store_root=None):
    """The full daily report from a run: every report table, stacked in long form."""
    store = _store(spark, store_root, "report")
    result = run_day(
        spark,
        shipments(spark, tables_dir),
        store,
        _cfg(as_of, run_ts),
        ScoreConfig(),
        rating_history_table(spark, tables_dir),
        rating_log_table(spark, tables_dir),
    )
    return reports.stack_reports(result.reports)


def approx_rating_quantiles(spark, tables_dir):
    return approx.approx_rating_quantiles(rating_history_table(spark, tables_dir))


def history_duplicate_keys(spark, tables_dir):
    return quality.history_duplicate_keys(rating_history_table(spark, tables_dir))


def history_label_check(spark, tables_dir):
    return quality.history_label_check(rating_history_table(spark, tables_dir))


def history_log_reconciliation(spark, tables_dir):
    return logs.history_log_reconciliation(rating_history_table(spark, tables_dir), rating_log_table(spark, tables_dir))


# -- the rolling log ---------------------------------------------------------

def log_daily_summary(spark, tables_dir):
    return logs.log_daily_summary(rating_log_table(spark, tables_dir))


def rating_as_of(spark, tables_dir, as_of_day=dt.date(2024, 8, 20)):
    return logs.rating_as_of(rating_log_table(spark, tables_dir), as_of_day)


def customer_rating_trajectory(spark, tables_dir):
    return logs.customer_rating_trajectory(rating_log_table(spark, tables_dir))


def rating_day_over_day(spark, tables_dir):
    return logs.rating_day_over_day(rating_log_table(spark, tables_dir))


def log_rerun_days(spark, tables_dir):
    return logs.log_rerun_days(rating_log_table(spark, tables_dir))


# -- streaming ---------------------------------------------------------------

def _stream_source(spark, tables_dir, name) -> tuple[str, str]:
    """Folder and file pattern of a table: its own folder of part files, or the one file that it is."""
    path = table_path(tables_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def streaming_recent_activity(spark, tables_dir, as_of=None, out_root=None, files_per_batch=None):
    """Stream the shipment report in and return recent activity once all has arrived."""
    stream = s_ship.read_shipment_stream(spark, *_stream_source(spark, tables_dir, "shipments"), files_per_batch)
    return s_ship.streaming_recent_activity(spark, stream, out_root or scratch_path(spark, "stream-activity"), _cfg(as_of))


def streaming_daily_shipment_counts(spark, tables_dir, out_root=None, files_per_batch=None):
    """Stream the shipment report in and return the daily series once all has arrived."""
    stream = s_ship.read_shipment_stream(spark, *_stream_source(spark, tables_dir, "shipments"), files_per_batch)
    return s_ship.streaming_daily_shipment_counts(spark, stream, out_root or scratch_path(spark, "stream-daily"))


def streaming_closed_days(spark, tables_dir, close_after=7, out_root=None, files_per_batch=None):
    """Stream the shipment report in and return each day's closed figures and their corrections."""
    stream = s_ship.read_shipment_stream(spark, *_stream_source(spark, tables_dir, "shipments"), files_per_batch)
    return s_closed.streaming_closed_days(spark, stream, out_root or scratch_path(spark, "stream-closed"), close_after)


def streaming_drop_ingest(spark, tables_dir, out_root=None, files_per_batch=None):
    """Stream landed lines in; return the valid rows once all have arrived."""
    stream = s_drops.read_drop_stream(spark, *_stream_source(spark, tables_dir, "shipment_drops"), files_per_batch)
    return s_drops.streaming_drop_ingest(spark, stream, out_root or scratch_path(spark, "stream-drops"))["valid"]


def streaming_latest_rating(spark, tables_dir, out_root=None, files_per_batch=None):
    """Stream the rating log in; return each buyer's latest row once all has arrived."""
    stream = s_latest.read_log_stream(spark, *_stream_source(spark, tables_dir, "rating_log"), files_per_batch)
    return s_latest.streaming_latest_rating(spark, stream, out_root or scratch_path(spark, "stream-latest"))
