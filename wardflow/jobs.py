"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from wardflow.models.admission import admission_hazard_model, admission_outcome_models
from wardflow.models.clustering import trajectory_clusters
from wardflow.models.explanation import feature_importance, prediction_attributions
from wardflow.models.recalibration import isotonic_recalibration, logistic_recalibration
from wardflow.models.risk import (
    deep_sequence_model,
    logistic_risk_model,
    tree_trend_model,
)
from wardflow.models.selection import (
    cross_validated_tuning,
    model_comparison,
    rolling_validation,
)
from wardflow.plans.alerts.bedside_score import early_warning_scores
from wardflow.plans.alerts.calibration import baseline_risk_deciles, calibration_curve
from wardflow.plans.alerts.discrimination import (
    bootstrap_roc_interval,
    horizon_discrimination,
    subgroup_performance,
)
from wardflow.plans.alerts.episodes import (
    alert_episodes,
    lead_time,
    nurse_alert_agreement,
    rapid_response_triggers,
)
from wardflow.plans.alerts.thresholds import (
    alert_snooze_policies,
    approx_alerted_patients,
    best_threshold,
    decision_curve,
    threshold_sweep,
)
from wardflow.plans.cohort.courses import (
    hourly_trajectories,
    oxygen_transitions,
    pre_event_drift,
)
from wardflow.plans.cohort.outcomes import event_free_survival, outcome_prevalence
from wardflow.plans.cohort.summaries import (
    approx_measure_quantiles,
    cohort_summary,
    feature_correlations,
    stay_summaries,
)
from wardflow.plans.features.labels import custom_event_labels, multi_horizon_labels
from wardflow.plans.features.sequences import sequence_windows, stay_sequences
from wardflow.plans.features.splits import (
    patient_split,
    rolling_folds,
    stratified_patient_folds,
)
from wardflow.plans.features.trends import smoothed_vitals, trend_features
from wardflow.plans.maintenance.cleaning import publish_valid_stays, repair_oxygen_rows
from wardflow.plans.maintenance.exchange import export_cohort_csv, import_cohort
from wardflow.plans.maintenance.filling import fill_hourly_series
from wardflow.plans.maintenance.versions import vitals_version_diff
from wardflow.plans.quality.drift import feed_drift
from wardflow.plans.quality.keys import (
    duplicate_keys,
    key_alignment,
    missing_hours,
    patient_coverage,
    stay_length_audit,
)
from wardflow.plans.quality.profile import column_completeness, column_profile
from wardflow.plans.quality.validation import validate_dataset, validation_verdict
from wardflow.plans.quality.violations import (
    labs_violations,
    patient_violations,
    violation_samples,
    vitals_violations,
)
from wardflow.plans.releases.failures import release_failure_details
from wardflow.plans.releases.loading import load_release_csv, release_header_check
from wardflow.plans.releases.manifests import (
    file_digests,
    manifest_build,
    manifest_check,
    manifest_file_status,
)
from wardflow.plans.releases.panel_files import reload_release_panels
from wardflow.plans.releases.panels import build_release_panels
from wardflow.plans.releases.pooling import pool_releases
from wardflow.plans.releases.validation import validate_releases
from wardflow.plans.releases.workflow import release_run
from wardflow.plans.views.audit import label_audit, target_rate
from wardflow.plans.views.publish import (
    build_ml_ready_view,
    build_views,
    build_views_first_patients,
    feature_target_split,
    hourly_panel,
)
from wardflow.streaming.alerts import stream_alert_episodes, stream_alert_load
from wardflow.streaming.corrections import merge_vitals_corrections, refresh_panel
from wardflow.streaming.landing import stream_land_feed
from wardflow.streaming.pairing import stream_pair_readings
from wardflow.streaming.scoring import stream_score_vitals
from wardflow.streaming.status import stream_delayed_labels, stream_patient_board
from wardflow.streaming.vitals import stream_build_panel, stream_validate_vitals

JOBS = (
    # Views
    build_views,
    build_ml_ready_view,
    build_views_first_patients,
    label_audit,
    target_rate,
    hourly_panel,
    feature_target_split,
    # Data quality
    validate_dataset,
    patient_violations,
    vitals_violations,
    labs_violations,
    violation_samples,
    duplicate_keys,
    patient_coverage,
    key_alignment,
    stay_length_audit,
    missing_hours,
    column_completeness,
    column_profile,
    validation_verdict,
    feed_drift,
    # Releases
    validate_releases,
    manifest_build,
    manifest_check,
    release_run,
    load_release_csv,
    build_release_panels,
    manifest_file_status,
    release_header_check,
    file_digests,
    release_failure_details,
    reload_release_panels,
    pool_releases,
    # Maintenance
    publish_valid_stays,
    repair_oxygen_rows,
    vitals_version_diff,
    export_cohort_csv,
    import_cohort,
    fill_hourly_series,
    # Cohort analyses
    cohort_summary,
    outcome_prevalence,
    hourly_trajectories,
    pre_event_drift,
    event_free_survival,
    feature_correlations,
    oxygen_transitions,
    stay_summaries,
    approx_measure_quantiles,
    # Features, labels and splits
    trend_features,
    smoothed_vitals,
    multi_horizon_labels,
    custom_event_labels,
    sequence_windows,
    stay_sequences,
    patient_split,
    stratified_patient_folds,
    rolling_folds,
    # Alerts
    rapid_response_triggers,
    threshold_sweep,
    best_threshold,
    alert_episodes,
    lead_time,
    calibration_curve,
    horizon_discrimination,
    subgroup_performance,
    alert_snooze_policies,
    nurse_alert_agreement,
    baseline_risk_deciles,
    approx_alerted_patients,
    bootstrap_roc_interval,
    decision_curve,
    early_warning_scores,
    # Models
    logistic_recalibration,
    isotonic_recalibration,
    admission_hazard_model,
    trajectory_clusters,
    logistic_risk_model,
    tree_trend_model,
    model_comparison,
    feature_importance,
    prediction_attributions,
    cross_validated_tuning,
    rolling_validation,
    admission_outcome_models,
    deep_sequence_model,
    # Streaming
    merge_vitals_corrections,
    refresh_panel,
    stream_build_panel,
    stream_validate_vitals,
    stream_land_feed,
    stream_pair_readings,
    stream_delayed_labels,
    stream_alert_episodes,
    stream_alert_load,
    stream_patient_board,
    stream_score_vitals,
)
