"""Every job by name, for the command line."""

from canopy.plans import dashboard, export, geo, health, loading, logs, maintenance, production, quality, registry, security, weather
from canopy.streaming import jobs as streams

JOBS = {
    "load_plantation_tables": loading.load_plantation_tables,
    "farm_directory_export": registry.farm_directory_export,
    "lots_summary_export": registry.lots_summary_export,
    "production_analytics": production.production_analytics,
    "security_events_report": security.security_events_report,
    "weather_report": weather.weather_report,
    "lot_tree_listing": registry.lot_tree_listing,
    "flagged_tree_events": security.flagged_tree_events,
    "query_stats_report": logs.query_stats_report,
    "tree_updates_upsert": maintenance.tree_updates_upsert,
    "tree_records_ingest": maintenance.tree_records_ingest,
    "registry_refresh": maintenance.registry_refresh,
    "insert_farms_if_absent": maintenance.insert_farms_if_absent,
    "insert_lots_if_absent": maintenance.insert_lots_if_absent,
    "cascade_delete_farms": maintenance.cascade_delete_farms,
    "constraint_violations": quality.constraint_violations,
    "range_violations": quality.range_violations,
    "data_quality_report": quality.data_quality_report,
    "unknown_references": quality.unknown_references,
    "table_counts": quality.table_counts,
    "feed_arrival_report": quality.feed_arrival_report,
    "security_events_stream": streams.security_events_stream,
    "weather_alert_stream": streams.weather_alert_stream,
    "query_stats_stream": streams.query_stats_stream,
    "request_latency_stream": streams.request_latency_stream,
    "farm_by_slug": registry.farm_by_slug,
    "farms_by_ids": registry.farms_by_ids,
    "select_lots": registry.select_lots,
    "trees_by_codes": registry.trees_by_codes,
    "filter_trees": registry.filter_trees,
    "farm_hierarchy": registry.farm_hierarchy,
    "trees_by_id_list": registry.trees_by_id_list,
    "farm_nested_tree": registry.farm_nested_tree,
    "lot_tree_metrics": registry.lot_tree_metrics,
    "farm_analytics": registry.farm_analytics,
    "farm_summary_view": registry.farm_summary_view,
    "lot_summary_view": registry.lot_summary_view,
    "lot_rollup_nested": registry.lot_rollup_nested,
    "flagged_trees": security.flagged_trees,
    "top_security_trees": security.top_security_trees,
    "enrich_events": security.enrich_events,
    "daily_security_counts": security.daily_security_counts,
    "approx_distinct_flagged_trees": security.approx_distinct_flagged_trees,
    "farm_incident_hotspots": security.farm_incident_hotspots,
    "weather_flags": weather.weather_flags,
    "lot_weather_daily": weather.lot_weather_daily,
    "tree_age": production.tree_age,
    "lot_yield_history": production.lot_yield_history,
    "lot_yield_model": production.lot_yield_model,
    "device_record_trees": geo.device_record_trees,
    "performance_regressions": logs.performance_regressions,
    "growth_profile": production.growth_profile,
    "harvest_forecast": production.harvest_forecast,
    "production_after_updates": production.production_after_updates,
    "tree_health_transitions": health.tree_health_transitions,
    "unhealthy_tree_clusters": health.unhealthy_tree_clusters,
    "ingest_lot_boundaries": geo.ingest_lot_boundaries,
    "lot_geometries_wkt": geo.lot_geometries_wkt,
    "tree_coordinates": geo.tree_coordinates,
    "lot_areas": geo.lot_areas,
    "lot_distances": geo.lot_distances,
    "lots_within_radius": geo.lots_within_radius,
    "tree_lot_containment": geo.tree_lot_containment,
    "trees_outside_own_lot": geo.trees_outside_own_lot,
    "square_boundaries": geo.square_boundaries,
    "lot_grid": geo.lot_grid,
    "expand_plantings": maintenance.expand_plantings,
    "clustered_tables_write": maintenance.clustered_tables_write,
    "slow_queries": logs.slow_queries,
    "request_summary": logs.request_summary,
    "request_errors": logs.request_errors,
    "endpoint_latency": logs.endpoint_latency,
    "approx_endpoint_latency_quantiles": logs.approx_endpoint_latency_quantiles,
    "daily_latency": logs.daily_latency,
    "endpoint_efficiency": logs.endpoint_efficiency,
    "efficiency_rollup": logs.efficiency_rollup,
    "unbatched_estimate": logs.unbatched_estimate,
    "performance_findings": logs.performance_findings,
    "latency_grades": logs.latency_grades,
    "request_statements": logs.request_statements,
    "statement_patterns": logs.statement_patterns,
    "incident_weather": weather.incident_weather,
    "weather_alert_spells": weather.weather_alert_spells,
    "lot_boundary_overlaps": geo.lot_boundary_overlaps,
    "tree_map_tiles": geo.tree_map_tiles,
    "tree_history": health.tree_history,
    "fungal_threat_forecast": health.fungal_threat_forecast,
    "lot_yield_benchmark": production.lot_yield_benchmark,
    "incident_waves_stream": streams.incident_waves_stream,
    "farm_dashboard": dashboard.farm_dashboard,
    "service_snapshot_export": export.service_snapshot_export,
}
