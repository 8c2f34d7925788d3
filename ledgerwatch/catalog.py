"""Job registry, by name. Each job takes a session, paths and options, and returns a DataFrame."""

from __future__ import annotations

from ledgerwatch.fraud import (
    analysis,
    classic_report,
    coverage,
    documents,
    incremental,
    reports,
    sequences,
    velocity,
)
from ledgerwatch.history import audits, holders, repairs, terminals, turnover
from ledgerwatch.loads import (
    blacklist,
    dimensions,
    extracts,
    intake,
    layout,
    transactions,
)
from ledgerwatch.models import anomalies, card_alerts, rejections, segments, volumes
from ledgerwatch.networks import identities, risk
from ledgerwatch.plans import backlog, daily, rebuild, retirement, setup, upkeep
from ledgerwatch.quality import blacklist as blacklist_checks
from ledgerwatch.quality import feeds as feed_checks
from ledgerwatch.quality import warehouse as warehouse_checks
from ledgerwatch.sketches import resends, traffic
from ledgerwatch.streaming import alerts, monitors
from ledgerwatch.streaming import blacklist as blacklist_stream
from ledgerwatch.streaming import loads as load_streams

JOBS = {
    job.__name__: job
    for job in (
        setup.first_load,
        daily.daily_run,
        backlog.backlog_catch_up,
        rebuild.rebuild_from_archive,
        retirement.retire_old_rows,
        upkeep.compact_days,
        upkeep.obsolete_folders,
        intake.file_intake_and_archive,
        intake.read_spreadsheet_feeds,
        extracts.extract_source_changes,
        extracts.extract_from_live_database,
        extracts.merge_staged_dimensions,
        extracts.detect_deleted_keys,
        extracts.advance_watermarks,
        transactions.load_transactions,
        transactions.load_new_transactions_only,
        transactions.upsert_transactions,
        transactions.quarantine_transaction_lines,
        layout.partition_fact_by_day,
        blacklist.load_blacklist,
        blacklist.load_backdated_blacklist,
        dimensions.load_cards,
        dimensions.load_accounts,
        dimensions.load_accounts_with_lookback,
        dimensions.load_clients,
        dimensions.load_terminals,
        dimensions.load_terminal_changes,
        dimensions.legacy_delete_marking,
        holders.transactions_as_of,
        holders.current_card_holders,
        holders.card_ownership_timeline,
        turnover.account_turnover,
        terminals.terminal_history_from_snapshots,
        terminals.terminal_drift,
        audits.audit_history,
        audits.client_attribute_changes,
        audits.active_keys_over_time,
        repairs.repair_card_history,
        repairs.compact_client_history,
        feed_checks.validate_feeds,
        feed_checks.late_transactions,
        feed_checks.missed_changes,
        warehouse_checks.orphan_references,
        warehouse_checks.uses_out_of_service,
        warehouse_checks.duplicate_transactions,
        warehouse_checks.reconcile_clients,
        blacklist_checks.blacklist_sheet_history,
        blacklist_checks.blacklist_format_misses,
        classic_report.fraud_report,
        coverage.report_join_coverage,
        reports.fraud_report_current,
        reports.fraud_report_point_in_time,
        reports.report_backfill,
        incremental.fraud_report_delta,
        sequences.card_sequence,
        sequences.rule_different_cities,
        sequences.rule_selection_amount,
        sequences.rule_threshold_sweep,
        sequences.amount_probing_runs,
        sequences.client_different_cities,
        documents.rule_invalid_passport,
        documents.rule_invalid_account,
        documents.blacklist_lookback,
        documents.expiry_watchlist,
        velocity.card_velocity,
        velocity.other_city_uses,
        analysis.rule_overlap,
        analysis.fraud_summary,
        analysis.fraud_cases,
        analysis.riskiest_terminals,
        analysis.common_points_of_use,
        load_streams.stream_file_drop,
        load_streams.stream_unique_transactions,
        load_streams.stream_card_history,
        alerts.stream_different_cities,
        alerts.stream_selection_amount,
        alerts.stream_fraud_report,
        blacklist_stream.stream_blacklist_matches,
        monitors.stream_city_traffic,
        monitors.stream_terminal_rejects,
        monitors.stream_card_bursts,
        identities.client_identity_rings,
        identities.blacklist_link_distance,
        risk.card_terminal_risk_spread,
        traffic.approx_active_cards,
        traffic.approx_amount_quantiles,
        traffic.approx_heavy_keys,
        resends.approx_seen_transactions,
        rejections.reject_model,
        card_alerts.card_alert_model,
        segments.card_segments,
        volumes.city_volume_forecast,
        anomalies.transaction_anomaly_scores,
    )
}
