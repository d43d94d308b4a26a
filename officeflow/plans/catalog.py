"""Every job by name, each a function of (spark, folder of input tables)."""

from __future__ import annotations

from officeflow.plans import conversion, rates, register, snapshots
from officeflow.streaming import autosave, conversions, intake
from officeflow.streaming import rates as stream_rates

JOBS = {
    "staff_load": register.staff_load,
    "register_bootstrap": register.register_bootstrap,
    "staff_by_id": register.staff_by_id,
    "staff_count": register.staff_count,
    "staff_field_projection": register.staff_field_projection,
    "name_search": register.name_search,
    "department_search": register.department_search,
    "min_salary_filter": register.min_salary_filter,
    "staff_search": register.staff_search,
    "above_average_salary": register.above_average_salary,
    "salary_bands": register.salary_bands,
    "salary_band_counts": register.salary_band_counts,
    "department_stats": register.department_stats,
    "department_report": register.department_report,
    "department_avg_salary": register.department_avg_salary,
    "department_headcount": register.department_headcount,
    "department_share": register.department_share,
    "hiring_timeline": register.hiring_timeline,
    "department_stats_text": register.department_stats_text,
    "above_average_text": register.above_average_text,
    "department_report_text": register.department_report_text,
    "salary_report_text": register.salary_report_text,
    "register_report_bundle": register.register_report_bundle,
    "department_salary_in_currencies": register.department_salary_in_currencies,
    "staff_form_validation": register.staff_form_validation,
    "staff_intake": register.staff_intake,
    "stream_staff_intake": intake.stream_staff_intake,
    "staff_removal": register.staff_removal,
    "staff_removal_counts": register.staff_removal_counts,
    "register_upkeep": register.register_upkeep,
    "shared_register": register.shared_register,
    "register_cleaning": register.register_cleaning,
    "staff_merge": register.staff_merge,
    "workforce_by_month": register.workforce_by_month,
    "rate_feed_ingest": rates.rate_feed_ingest,
    "invert_rates": rates.invert_rates,
    "cross_rates": rates.cross_rates,
    "rate_resolution": rates.rate_resolution,
    "rate_resolution_basic": rates.rate_resolution_basic,
    "rate_refresh": rates.rate_refresh,
    "stream_rate_resolution": stream_rates.stream_rate_resolution,
    "stream_rate_periods": stream_rates.stream_rate_periods,
    "rate_cache_write": rates.rate_cache_write,
    "rate_cache_read": rates.rate_cache_read,
    "current_rate_caches": rates.current_rate_caches,
    "rate_summary": rates.rate_summary,
    "rate_dimension": rates.rate_dimension,
    "daily_rates": rates.daily_rates,
    "offline_rate_check": rates.offline_rate_check,
    "amount_parsing": conversion.amount_parsing,
    "amount_formatting": conversion.amount_formatting,
    "pick_source_amount": conversion.pick_source_amount,
    "convert_to_base": conversion.convert_to_base,
    "convert_from_base": conversion.convert_from_base,
    "convert_amounts": conversion.convert_amounts,
    "conversion_rejects": conversion.conversion_rejects,
    "reprice_forms": conversion.reprice_forms,
    "convert_asof": conversion.convert_asof,
    "conversion_history": conversion.conversion_history,
    "conversion_job": conversion.conversion_job,
    "converter_visits": conversion.converter_visits,
    "fallback_repricing": conversion.fallback_repricing,
    "bad_rate_correction": conversion.bad_rate_correction,
    "stream_conversions": conversions.stream_conversions,
    "stream_history": conversions.stream_history,
    "versioned_snapshots": snapshots.versioned_snapshots,
    "latest_snapshot": snapshots.latest_snapshot,
    "snapshot_catalog": snapshots.snapshot_catalog,
    "snapshot_save_job": snapshots.snapshot_save_job,
    "snapshot_pruning": snapshots.snapshot_pruning,
    "sidecar_catalog_load": snapshots.sidecar_catalog_load,
    "current_snapshot_metadata": snapshots.current_snapshot_metadata,
    "stream_autosave": autosave.stream_autosave,
    "session_activity": conversion.session_activity,
    "rate_feed_health": rates.rate_feed_health,
    "department_salary_history": register.department_salary_history,
    "conversion_volume_by_day": conversion.conversion_volume_by_day,
    "snapshot_storage_by_canvas": snapshots.snapshot_storage_by_canvas,
}
