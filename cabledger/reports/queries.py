"""Entry points that run each report on the clean trips in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.reports import demand, fleet, revenue, routes, standard
from cabledger.sources.dataset import Dataset


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip count and average fare, duration and distance per day."""
    return standard.daily_summary(Dataset(spark, folder).clean_trips())


def hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average daily trip count and fare per hour of day."""
    return standard.hourly_demand(Dataset(spark, folder).clean_trips())


def pickup_location_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 busiest pickup locations."""
    return standard.pickup_location_ranking(Dataset(spark, folder).clean_trips())


def pickup_location_tip_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average card tip percentage at the 20 busiest pickup locations."""
    return standard.pickup_location_tip_pct(Dataset(spark, folder).clean_trips())


def payment_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip count, average fare and average total per payment type."""
    return standard.payment_type_breakdown(Dataset(spark, folder).clean_trips())


def top_zones_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 busiest pickup locations per hour of day, with zone names."""
    dataset = Dataset(spark, folder)
    return demand.top_zones_by_hour(dataset.clean_trips(), dataset.zones())


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return average demand for each hour of the week, including hours without trips."""
    return demand.weekday_hour_demand(Dataset(spark, folder).clean_trips())


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily trip counts with weekly trends and month-to-date totals."""
    return demand.daily_trend(Dataset(spark, folder).clean_trips())


def zone_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-over-month rank change of each pickup location."""
    return demand.zone_rank_changes(Dataset(spark, folder).clean_trips())


def demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours in which a location's pickup count was far above its mean."""
    return demand.demand_spikes(Dataset(spark, folder).clean_trips())


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and tips by month, vendor and payment type, with subtotals."""
    return revenue.revenue_cube(Dataset(spark, folder).clean_trips())


def payment_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily trip counts pivoted by payment type."""
    return revenue.payment_mix_by_day(Dataset(spark, folder).clean_trips())


def tip_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return a monthly histogram of card tips as a percentage of the fare."""
    return revenue.tip_distribution(Dataset(spark, folder).clean_trips())


def distance_band_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return cost per mile and speed by distance band and hour of day."""
    return revenue.distance_band_costs(Dataset(spark, folder).clean_trips())


def revenue_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue share of each decile of trips by total amount."""
    return revenue.revenue_deciles(Dataset(spark, folder).clean_trips())


def route_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip count, average fare and duration percentiles per route."""
    return routes.route_matrix(Dataset(spark, folder).clean_trips())


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip metrics by pickup and dropoff borough."""
    dataset = Dataset(spark, folder)
    return routes.borough_flows(dataset.clean_trips(), dataset.zones())


def trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return peak concurrent trips per day, a lower bound on the number of active cabs."""
    return fleet.trips_in_progress(Dataset(spark, folder).clean_trips())


def zone_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the busiest 60-minute sliding window per location and day."""
    return fleet.zone_peak_demand(Dataset(spark, folder).clean_trips())


def zone_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net inflow (dropoffs minus pickups) per location and hour."""
    return fleet.zone_net_flow(Dataset(spark, folder).clean_trips())


def next_pickup_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average wait from a dropoff to the next pickup at the same location."""
    return fleet.next_pickup_wait(Dataset(spark, folder).clean_trips())
