"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from turnstile.plans import analysis_jobs, dashboard_jobs, feed_jobs, stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # dashboard results
    "search_overlay": dashboard_jobs.search_overlay,
    "search_overlay_in_season": dashboard_jobs.search_overlay_in_season,
    "search_overlay_selected": dashboard_jobs.search_overlay_selected,
    "media_overlay": dashboard_jobs.media_overlay,
    "media_overlay_in_season": dashboard_jobs.media_overlay_in_season,
    "media_overlay_selected": dashboard_jobs.media_overlay_selected,
    "overlay_correlation": dashboard_jobs.overlay_correlation,
    "media_overlay_correlation": dashboard_jobs.media_overlay_correlation,
    "interest_lead_lag": dashboard_jobs.interest_lead_lag,
    "eligible_games": dashboard_jobs.eligible_games,
    "eligible_games_in_season": dashboard_jobs.eligible_games_in_season,
    "year_domain": dashboard_jobs.year_domain,
    "game_type_domain": dashboard_jobs.game_type_domain,
    "dimension_domains": dashboard_jobs.dimension_domains,
    "game_detail": dashboard_jobs.game_detail,
    "key_metrics": dashboard_jobs.key_metrics,
    "key_metrics_in_season": dashboard_jobs.key_metrics_in_season,
    "trend_daily": dashboard_jobs.trend_daily,
    "trend_monthly": dashboard_jobs.trend_monthly,
    "trend_yearly": dashboard_jobs.trend_yearly,
    "home_team_ranking": dashboard_jobs.home_team_ranking,
    "weekday_profile": dashboard_jobs.weekday_profile,
    "month_profile": dashboard_jobs.month_profile,
    "month_profile_in_season": dashboard_jobs.month_profile_in_season,
    "media_detail": dashboard_jobs.media_detail,
    "trends_detail": dashboard_jobs.trends_detail,
    # loading, quality, delivery history, upserts, export
    "load_games": feed_jobs.load_games,
    "load_media": feed_jobs.load_media,
    "load_search_trends": feed_jobs.load_search_trends,
    "quarantine_games": feed_jobs.quarantine_games,
    "quarantine_articles": feed_jobs.quarantine_articles,
    "quarantine_trends": feed_jobs.quarantine_trends,
    "load_quality_report": feed_jobs.load_quality_report,
    "late_game_deliveries": feed_jobs.late_game_deliveries,
    "late_articles": feed_jobs.late_articles,
    "duplicate_deliveries_report": feed_jobs.duplicate_deliveries_report,
    "duplicate_articles_report": feed_jobs.duplicate_articles_report,
    "corrections_audit": feed_jobs.corrections_audit,
    "upsert_games": feed_jobs.upsert_games,
    "upsert_articles": feed_jobs.upsert_articles,
    "export_clean_games": feed_jobs.export_clean_games,
    "late_delivery_impact": feed_jobs.late_delivery_impact,
    "game_history": feed_jobs.game_history,
    # breakdowns, team and coverage analyses, search series, models
    "weekday_by_game_type": analysis_jobs.weekday_by_game_type,
    "season_calendar": analysis_jobs.season_calendar,
    "attendance_by_year_and_type": analysis_jobs.attendance_by_year_and_type,
    "attendance_rollup": analysis_jobs.attendance_rollup,
    "team_home_away_summary": analysis_jobs.team_home_away_summary,
    "arena_ranking": analysis_jobs.arena_ranking,
    "state_city_breakdown": analysis_jobs.state_city_breakdown,
    "team_year_ranking": analysis_jobs.team_year_ranking,
    "yearly_change": analysis_jobs.yearly_change,
    "monthly_change": analysis_jobs.monthly_change,
    "deseasonalized_monthly_attendance": analysis_jobs.deseasonalized_monthly_attendance,
    "team_month_matrix": analysis_jobs.team_month_matrix,
    "team_attendance_share": analysis_jobs.team_attendance_share,
    "attendance_percentiles": analysis_jobs.attendance_percentiles,
    "approx_attendance_quantiles": analysis_jobs.approx_attendance_quantiles,
    "head_to_head": analysis_jobs.head_to_head,
    "attendance_outliers": analysis_jobs.attendance_outliers,
    "team_rolling_attendance": analysis_jobs.team_rolling_attendance,
    "team_attendance_trend": analysis_jobs.team_attendance_trend,
    "team_matchup_components": analysis_jobs.team_matchup_components,
    "team_search_vs_attendance": analysis_jobs.team_search_vs_attendance,
    "outlet_ranking": analysis_jobs.outlet_ranking,
    "outlet_monthly_top": analysis_jobs.outlet_monthly_top,
    "daily_article_counts": analysis_jobs.daily_article_counts,
    "monthly_mentions": analysis_jobs.monthly_mentions,
    "approx_distinct_articles_per_outlet": analysis_jobs.approx_distinct_articles_per_outlet,
    "approx_distinct_titles_per_month": analysis_jobs.approx_distinct_titles_per_month,
    "approx_top_outlets": analysis_jobs.approx_top_outlets,
    "team_media_mentions": analysis_jobs.team_media_mentions,
    "team_coverage_vs_attendance": analysis_jobs.team_coverage_vs_attendance,
    "term_monthly_interest": analysis_jobs.term_monthly_interest,
    "term_peak_month": analysis_jobs.term_peak_month,
    "series_summary": analysis_jobs.series_summary,
    "search_month_profile": analysis_jobs.search_month_profile,
    "term_yearly_interest": analysis_jobs.term_yearly_interest,
    "outlet_share_trend": analysis_jobs.outlet_share_trend,
    "arena_utilisation": analysis_jobs.arena_utilisation,
    "team_search_lead_lag": analysis_jobs.team_search_lead_lag,
    "team_coverage_share": analysis_jobs.team_coverage_share,
    "media_overlay_by_outlet": analysis_jobs.media_overlay_by_outlet,
    "pregame_coverage": analysis_jobs.pregame_coverage,
    "syndicated_stories": analysis_jobs.syndicated_stories,
    "attendance_drivers": analysis_jobs.attendance_drivers,
    "selection_options": analysis_jobs.selection_options,
    "name_variants": analysis_jobs.name_variants,
    "attendance_model": analysis_jobs.attendance_model,
    "interest_forecast": analysis_jobs.interest_forecast,
    "team_clusters": analysis_jobs.team_clusters,
    "sampled_key_metrics": analysis_jobs.sampled_key_metrics,
    "attendance_dashboard": analysis_jobs.attendance_dashboard,
    # streaming
    "stream_game_ingest": stream_jobs.stream_game_ingest,
    "stream_current_games": stream_jobs.stream_current_games,
    "stream_current_articles": stream_jobs.stream_current_articles,
    "stream_monthly_attendance": stream_jobs.stream_monthly_attendance,
    "stream_monthly_mentions": stream_jobs.stream_monthly_mentions,
}
