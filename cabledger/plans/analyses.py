"""Registry of analyses that can be run against a warehouse by name."""

from pyspark.sql import DataFrame

from cabledger.estimates import samples, sketches
from cabledger.models import profiles, tariff
from cabledger.network.catchments import catchments
from cabledger.network.communities import communities
from cabledger.network.flow_rank import flow_rank
from cabledger.network.travel_times import travel_times
from cabledger.operators.cleaning import with_derived_columns, with_outcome
from cabledger.operators.rules import STANDARD_RULES, Rules
from cabledger.quality import deliveries, faults, limits, losses
from cabledger.reports import demand, fleet, revenue, routes, standard
from cabledger.sources.warehouse import Warehouse

_CLEAN_ANALYSES = {
    "clean_trips": lambda trips: trips,
    "daily_summary": standard.daily_summary,
    "hourly_demand": standard.hourly_demand,
    "pickup_location_ranking": standard.pickup_location_ranking,
    "pickup_location_tip_pct": standard.pickup_location_tip_pct,
    "payment_type_breakdown": standard.payment_type_breakdown,
    "weekday_hour_demand": demand.weekday_hour_demand,
    "daily_trend": demand.daily_trend,
    "zone_rank_changes": demand.zone_rank_changes,
    "demand_spikes": demand.demand_spikes,
    "revenue_cube": revenue.revenue_cube,
    "payment_mix_by_day": revenue.payment_mix_by_day,
    "tip_distribution": revenue.tip_distribution,
    "distance_band_costs": revenue.distance_band_costs,
    "revenue_deciles": revenue.revenue_deciles,
    "route_matrix": routes.route_matrix,
    "trips_in_progress": fleet.trips_in_progress,
    "zone_peak_demand": fleet.zone_peak_demand,
    "zone_net_flow": fleet.zone_net_flow,
    "next_pickup_wait": fleet.next_pickup_wait,
    "month_drift": deliveries.month_drift,
    "near_duplicate_trips": faults.near_duplicate_trips,
    "route_fare_outliers": faults.route_fare_outliers,
    "cost_limit_clipping": limits.cost_limit_clipping,
    "approx_busy_routes": sketches.busy_routes,
    "sampled_payment_breakdown": samples.sampled_payment_breakdown,
    "zone_flow_rank": flow_rank,
    "zone_travel_times": travel_times,
    "zone_catchments": catchments,
    "zone_communities": communities,
    "zone_profile_clusters": profiles.cluster_profiles,
    "fare_tariff_fit": tariff.fit_tariff,
}
_CLEAN_ANALYSES_WITH_ZONES = {
    "top_zones_by_hour": demand.top_zones_by_hour,
    "borough_flows": routes.borough_flows,
}
_RAW_ANALYSES = {
    "derived_columns": with_derived_columns,
    "threshold_sensitivity": losses.threshold_sensitivity,
    "column_profile": deliveries.column_profile,
    "total_amount_reconciliation": deliveries.total_amount_reconciliation,
    "reversal_matching": faults.reversal_matching,
    "vendor_reporting_gaps": faults.vendor_reporting_gaps,
    "approx_rule_quantiles": sketches.rule_quantiles,
}
_RAW_ANALYSES_WITH_RULES = {
    "row_outcomes": with_outcome,
    "quality_waterfall": losses.waterfall,
    "rule_failure_counts": losses.failure_counts,
    "rule_overlap": losses.overlap,
    "vendor_quality_by_month": losses.vendor_quality,
    "late_and_stray_trips": deliveries.late_and_stray_trips,
    "settled_daily_fares": faults.settled_daily_fares,
    "audit_sample": samples.audit_sample,
}
_RAW_ANALYSES_WITH_ZONES = {
    "location_coverage": deliveries.location_coverage,
}

# Maps each analysis name to its function and required inputs.
_ANALYSES = {
    name: (analysis_fn, inputs)
    for inputs, analyses in (
        (["clean"], _CLEAN_ANALYSES),
        (["clean", "zones"], _CLEAN_ANALYSES_WITH_ZONES),
        (["raw"], _RAW_ANALYSES),
        (["raw", "rules"], _RAW_ANALYSES_WITH_RULES),
        (["raw", "zones"], _RAW_ANALYSES_WITH_ZONES),
    )
    for name, analysis_fn in analyses.items()
}

NAMES = sorted(_ANALYSES)


def analyze(
    warehouse: Warehouse,
    name: str,
    zones: DataFrame | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Run an analysis from ``NAMES`` on the warehouse's raw or clean table."""
    if name not in _ANALYSES:
        raise ValueError(f"no analysis is called {name}")
    analysis_fn, inputs = _ANALYSES[name]
    df = (warehouse.raw if "raw" in inputs else warehouse.clean).read()
    if "rules" in inputs:
        return analysis_fn(df, rules=rules)
    if "zones" not in inputs:
        return analysis_fn(df)
    if zones is None:
        raise ValueError(f"{name} needs the lookup table of locations")
    return analysis_fn(df, zones)
