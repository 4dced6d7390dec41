"""Registry of jobs and streams by name. A job takes a SparkSession and a data directory, and returns a DataFrame."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import ASSET, FEEDS, RATE
from tickloom.plans.candles import backtest, charts, indicators, provenance
from tickloom.plans.collection import polls, publishing, quotes
from tickloom.plans.conversion import coverage, prices, reports
from tickloom.plans.currencies import arbitrage, pegs, values
from tickloom.plans.market_cap import structure, totals
from tickloom.plans.models import (
    anomalies,
    forecasts,
    garch,
    neighbours,
    regimes,
    sectors,
)
from tickloom.plans.quality import continuity, deliveries, names, volumes
from tickloom.plans.series import bars, comovement, risk, ticker
from tickloom.plans.topics import cleanup, decoding, reconciliation
from tickloom.plans.upkeep import archive, converted, summaries
from tickloom.streaming import (
    alerts,
    collecting,
    converting,
    current,
    losses,
    processor,
    windows,
)

Job = Callable[[SparkSession, str], DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    polls.poll_reliability,
    quotes.vendor_cache_ages,
    quotes.quoted_spreads,
    publishing.publish_asset_feed,
    publishing.publish_rate_feed,
    publishing.replay_asset_archive,
    cleanup.compact_asset_topic,
    cleanup.compaction_losses,
    cleanup.expire_old_records,
    decoding.decode_records,
    decoding.quarantine_bad_records,
    decoding.payload_drift,
    reconciliation.reconcile_topic_archive,
    prices.convert_prices,
    prices.convert_at_last_rate,
    prices.convert_at_nearest_rate,
    prices.latest_converted_prices,
    coverage.conversion_coverage,
    coverage.tolerance_audit,
    reports.local_premium,
    reports.return_attribution,
    reports.top_movers,
    reports.approx_price_quantiles,
    charts.build_candles,
    charts.candle_rollups,
    charts.despiked_candles,
    charts.fill_candle_gaps,
    charts.local_day_rate_candles,
    provenance.candle_provenance,
    indicators.moving_bands,
    indicators.exponential_averages,
    backtest.backtest_breakouts,
    structure.market_dominance,
    structure.cap_weighted_index,
    structure.supply_changes,
    totals.build_market_cap,
    totals.preview_market_cap,
    totals.market_cap_overcount,
    totals.aligned_market_cap,
    totals.home_market_cap,
    bars.threshold_moves,
    bars.thin_price_charts,
    comovement.lead_asset_beta,
    comovement.return_correlations,
    risk.realized_volatility,
    risk.max_drawdown,
    ticker.trailing_day_stats,
    ticker.time_weighted_prices,
    continuity.feed_gaps,
    continuity.stale_price_runs,
    continuity.price_spikes,
    deliveries.dedup_asset_ticks,
    deliveries.feed_quality_report,
    deliveries.lateness_audit,
    names.repair_symbol_names,
    volumes.approx_distinct_ticks,
    volumes.approx_heavy_keys,
    arbitrage.triangular_gaps,
    arbitrage.arbitrage_cycles,
    values.conversion_routes,
    values.consistent_currency_values,
    pegs.stable_coin_pegs,
    archive.upsert_tick_archive,
    archive.read_recent_days,
    converted.backfill_late_pairs,
    converted.compact_converted_table,
    summaries.refresh_touched_days,
    summaries.merge_market_cap_updates,
    anomalies.tick_anomaly_scores,
    forecasts.forecast_price_range,
    forecasts.predict_direction,
    garch.fit_volatility_models,
    neighbours.approx_similar_assets,
    regimes.market_regimes,
    sectors.cluster_assets,
    sectors.market_factors,
    alerts.stream_jump_alerts,
    alerts.stream_range_breaks,
    converting.stream_convert_ticks,
    converting.resume_stream_after_stop,
    converting.stream_run_metrics,
    current.stream_dedup_ticks,
    current.stream_market_cap,
    current.stream_price_board,
    losses.stream_late_ticks,
    losses.stream_unconverted_ticks,
    processor.run_processor,
    processor.responses_to_candles,
    processor.run_daily_cycle,
    collecting.run_collector,
    windows.stream_closed_candles,
    windows.stream_converted_candles,
    windows.stream_sliding_rates,
    windows.stream_feed_sessions,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}

# Streams that can run alongside the processor. Each takes one topic per listed feed and its own working directory.
STREAMS: dict[str, tuple[Callable, Sequence[str]]] = {
    "closed_candles": (windows.append_closed_candles, [ASSET]),
    "converted_candles": (windows.update_converted_candles, FEEDS),
    "distinct_ticks": (current.append_distinct_ticks, [ASSET]),
    "feed_sessions": (windows.append_sessions, [RATE]),
    "jump_alerts": (alerts.alert_on_jumps, [RATE]),
    "late_ticks": (losses.set_aside_late, FEEDS),
    "market_cap": (current.update_market_cap, [ASSET]),
    "price_board": (current.update_board, FEEDS),
    "sliding_rates": (windows.update_sliding_windows, [RATE]),
    "unconverted_ticks": (losses.set_aside_unconverted, FEEDS),
}
