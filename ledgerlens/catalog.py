"""Registry of all queries and jobs, keyed by name, for the CLI."""

from ledgerlens.plans import (
    backtest,
    classifiers,
    company_profile,
    deliveries,
    filings,
    inventory,
    leverage,
    leverage_profile,
    model_selection,
    neighbours,
    panel,
    passengers,
    risk_profile,
    scores,
)
from ledgerlens.streaming import filings as filing_streams
from ledgerlens.streaming import risk as risk_streams

_QUERIES = (
    filings.filings_clean,
    filings.filings_unreadable_cells,
    filings.filings_sorted_export,
    filings.industry_top_filings,
    filings.industry_binary_codes,
    filings.sector_one_hot,
    company_profile.company_profile_job,
    company_profile.filings_value_counts,
    company_profile.filings_distinct_counts,
    company_profile.filings_log_histograms,
    company_profile.filings_correlations,
    company_profile.filings_median_trend,
    company_profile.sector_debt_boxes,
    company_profile.industry_median_ranking,
    company_profile.industry_debt_outliers,
    company_profile.approx_amount_quantiles,
    company_profile.approx_distinct_companies,
    leverage.leverage_dataset_job,
    leverage.leverage_ratios,
    leverage.leverage_ratio_summary,
    leverage.leverage_filter_audit,
    leverage.leverage_median_fill,
    leverage.leverage_apply_to_latest_year,
    leverage.approx_leverage_scaling,
    leverage_profile.leverage_profile_job,
    leverage_profile.leverage_feature_histograms,
    leverage_profile.leverage_feature_correlations,
    leverage_profile.leverage_feature_density,
    leverage_profile.leverage_pair_sample,
    leverage_profile.leverage_clusters,
    deliveries.csv_filings_ingest,
    deliveries.csv_unit_years_ingest,
    deliveries.csv_infer_schema,
    deliveries.csv_file_audit,
    inventory.table_missing_counts,
    inventory.table_shapes,
    passengers.passenger_encoding_job,
    passengers.passenger_report_job,
    passengers.passenger_fare_box,
    passengers.passenger_auto_histograms,
    passengers.passenger_density_curves,
    passengers.passenger_scatter_points,
    passengers.passenger_encoded_correlations,
    passengers.ticket_label_codes,
    passengers.csv_round_trip,
    panel.risk_feature_matrix,
    panel.risk_cases_matrix,
    panel.risk_derived_features,
    panel.scalers_fit_on_train,
    panel.split_prevalence,
    panel.stratified_folds,
    neighbours.knn_impute,
    neighbours.knn_impute_donors,
    neighbours.knn_impute_audit,
    neighbours.knn_impute_train_only,
    neighbours.approx_knn_impute,
    neighbours.nearest_train_neighbours,
    neighbours.approx_train_neighbours,
    neighbours.knn_vote_scores,
    risk_profile.risk_profile_job,
    risk_profile.risk_row_counts,
    risk_profile.risk_class_histograms,
    risk_profile.risk_class_boxes,
    risk_profile.risk_cases_correlations,
    risk_profile.risk_label_correlations,
    classifiers.logistic_scores,
    classifiers.forest_scores,
    classifiers.boosting_scores,
    classifiers.kernel_svm_margins,
    classifiers.calibrated_logistic_scores,
    classifiers.calibrated_knn_scores,
    classifiers.calibrated_ensemble_scores,
    classifiers.tree_feature_importances,
    classifiers.score_new_deliveries,
    model_selection.risk_model_job,
    model_selection.risk_winner_scores_job,
    backtest.yearly_backtest,
    scores.score_metric_report,
    scores.score_metrics_by_unit,
    scores.score_roc_curves,
    scores.score_threshold_sweep,
    scores.score_stored_decisions,
    scores.score_class_histograms,
    scores.approx_ranking_metrics,
    scores.score_leaderboard,
    scores.best_model_vs_baseline,
    scores.baseline_score_report,
    scores.paired_baseline_comparison,
    scores.soft_vote_stored_scores,
    scores.isotonic_recalibration,
    scores.scores_attach_to_units,
    filing_streams.stream_filings_ingest,
    filing_streams.stream_latest_filings,
    filing_streams.stream_leverage_features,
    filing_streams.stream_industry_moments,
    risk_streams.stream_risk_scoring,
    risk_streams.stream_score_monitor,
)

QUERIES = {query.__name__: query for query in _QUERIES}
