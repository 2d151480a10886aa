"""Catalogue of every job runnable on a data folder, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lectern.plans import (audience, demand, engagement, exams, failure_warnings, gym, houses, keywords, lateness,
                           logs, periods, recommendations, retention, segments, sessions, subscribers, trials)
from lectern.streaming import failures, ingest, quiet, viewing
from lectern.streaming import logs as live_logs

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [engagement, retention, sessions, segments, demand, periods, audience, lateness, keywords, logs, failure_warnings,
            exams, houses, subscribers, trials, gym, recommendations, live_logs, viewing, ingest, failures, quiet]

_NAMES = {
    engagement: ["course_ranking", "course_completion", "course_completion_scores",
                 "chapter_counts_per_course", "distinct_chapter_views", "views_with_courses",
                 "user_course_view_counts", "unscorable_views", "course_reach",
                 "course_ratings_built",
                 "user_course_matrix", "course_title_lookup", "view_files_as_table"],
    retention: ["course_engagement_by_week", "chapter_drop_off", "viewer_retention", "course_finish_times"],
    sessions: ["viewing_sessions"],
    segments: ["viewer_segments"],
    demand: ["course_demand_forecast"],
    periods: ["course_reach_by_period", "arrival_delays_by_period"],
    audience: ["also_watched"],
    lateness: ["view_lateness", "views_to_backfill"],
    keywords: ["top_keywords", "keyword_counts", "course_keywords", "subtitle_tokens", "subtitle_clean_lines",
               "common_words", "boring_word_hits", "raw_word_counts"],
    logs: ["log_file_ingest", "log_quarantine", "log_level_counts", "log_monthly_counts",
           "log_month_pivot"],
    failure_warnings: ["failure_warnings"],
    exams: ["exam_pass_flags", "exam_top_grade_flags", "exam_typed_results", "exam_bad_numbers",
            "exam_center_pass_rates", "exam_subject_stats", "exam_subject_year_pivot", "exam_modern_art_recent",
            "exam_distinct_years", "exam_pass_preview", "exam_score_roots", "exam_totals"],
    houses: ["house_describe", "house_price_correlations", "house_corr_matrix",
             "house_model_rows", "house_holdout_split", "house_feature_encoding",
             "house_price_grid", "house_price_model", "house_price_coefficients"],
    subscribers: ["subscriber_features", "subscriber_category_index", "subscriber_one_hot",
                  "subscriber_activity_labels", "inactivity_breakdown", "views_forecast", "inactivity_model",
                  "views_forecast_coefficients", "inactivity_model_coefficients",
                  "inactivity_model_confusion", "inactivity_scores",
                  "inactivity_rule_confusion", "inactivity_rule_rates",
                  "inactivity_rule_accuracy"],
    trials: ["trial_country_groups", "trial_labels", "trial_country_index", "trial_conversion",
             "trial_tree_rules"],
    gym: ["gym_feature_vectors", "reps_regression", "reps_predictions", "kmeans_sweep",
          "gym_gender_silhouette", "gym_cluster_profile", "gym_cluster_sse"],
    recommendations: ["course_recommendations", "recommend_with_history",
                      "recommendation_holdout_error"],
    live_logs: ["live_log_levels", "live_log_level_counts"],
    viewing: ["view_record_decode", "live_course_minutes", "live_course_hour_sliding",
              "live_course_leaderboard"],
    ingest: ["live_view_ingest"],
    failures: ["live_failure_impact"],
    quiet: ["live_quiet_courses"],
}

JOBS: dict[str, Job] = {name: getattr(module, name)
                        for module in _MODULES for name in _NAMES[module]}


def describe(name: str) -> str:
    """First line of a job's documentation."""
    doc = JOBS[name].__doc__ or ""
    return doc.strip().splitlines()[0] if doc.strip() else ""
