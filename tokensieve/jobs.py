"""Registry of all jobs, grouped as they are listed in the CLI."""

from tokensieve.models import (
    anomalies,
    crash_risk,
    holder_profiles,
    narratives,
    score_weights,
    suspicion,
)
from tokensieve.plans import (
    backtests,
    feeds,
    fraud,
    lists,
    market,
    monitoring,
    names,
    ownership,
    quality,
    safety,
    scores,
    screening,
    sketches,
    steps,
    wallets,
)
from tokensieve.streaming import (
    activity,
    alerts,
    ledger,
    lite_feed,
    live_screening,
    tokens,
)

GROUPS = {
    "Screening": (
        screening.screen_shortlist,
        screening.scheduled_screening,
        screening.ingest_cycle,
        screening.ingest_cycle_lite,
        screening.ingest_replay,
        screening.store_changes,
        screening.screening_funnel,
    ),
    "Single steps": (
        steps.admission_gate,
        steps.admission_gate_lite,
        steps.observation_scores,
        steps.token_upsert,
        steps.snapshot_append,
        steps.purge_candidates,
        steps.purge_cascade,
        steps.refresh_scores,
        steps.classify_tokens,
        steps.trend_boost,
        steps.promote_shortlist,
    ),
    "New-pairs feed": (
        feeds.pair_feed_scan,
        feeds.new_pairs_load,
        feeds.feed_quarantine,
        feeds.last_pair,
        feeds.pair_normalize,
        feeds.batch_dedup_first,
        feeds.batch_payload_export,
        feeds.feed_reconciliation,
    ),
    "Streams": (
        live_screening.stream_screening,
        tokens.stream_token_state,
        tokens.stream_token_upsert,
        tokens.stream_running_scores,
        lite_feed.stream_batch_export,
        lite_feed.stream_feed_to_store,
        alerts.stream_shortlist_alerts,
        alerts.stream_liquidity_alerts,
        alerts.stream_blacklist_hits,
        activity.stream_price_candles,
        activity.stream_coverage_sessions,
        activity.stream_trending_words,
        activity.stream_holder_join,
        ledger.stream_holder_ledger,
    ),
    "Score history": (
        scores.snapshot_stats,
        scores.score_history,
        scores.token_history_scan,
        scores.snapshot_compaction,
    ),
    "Side lists": (
        lists.blacklist_screen,
        lists.blacklist_merge,
        lists.deletion_log_merge,
        lists.golden_silver_lists,
        lists.shortlist_dossier,
    ),
    "Store quality": (
        quality.store_import,
        quality.conform_defaults,
        quality.primary_key_check,
        quality.domain_check,
        quality.foreign_key_check,
        quality.store_audit,
    ),
    "Feed monitoring": (
        monitoring.observation_profile,
        monitoring.observation_archive,
        monitoring.late_overwrites,
        monitoring.token_identity_history,
        monitoring.gate_rejection_report,
        sketches.approx_active_tokens,
        sketches.approx_ratio_quantiles,
        sketches.approx_hot_tokens,
    ),
    "Names": (
        names.name_words,
        names.stopword_filter,
        names.trending_words,
        names.rising_words,
        names.copycat_tokens,
        names.similar_names,
    ),
    "Market and backtests": (
        market.price_candles,
        market.hourly_leaderboard,
        market.shortlist_performance,
        backtests.tier_timeline,
        backtests.tier_backtest,
        backtests.threshold_sweep,
        backtests.launch_cohorts,
        backtests.survival_curve,
        backtests.purge_regret,
    ),
    "Scams and holders": (
        safety.shortlist_safety,
        fraud.rug_pull_events,
        fraud.bundler_signals,
        fraud.recycled_links,
        fraud.link_families,
        fraud.blacklist_proximity,
        ownership.whale_moves,
        ownership.developer_dumps,
        ownership.insider_outcomes,
        ownership.insider_exit_recovery,
        wallets.multi_wallet_buys,
        wallets.bundler_wallets,
        wallets.wallet_tracker,
    ),
    "Models": (
        crash_risk.crash_risk_model,
        suspicion.blacklist_model,
        score_weights.score_weight_fit,
        holder_profiles.holder_profile_clusters,
        narratives.name_narratives,
        anomalies.market_anomalies,
    ),
}

JOBS = {job.__name__: job for group in GROUPS.values() for job in group}
