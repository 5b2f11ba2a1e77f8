"""Entry points that run the graph analyses on a data folder's clean trips."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.network.balancing import balance_routes
from cabledger.network.catchments import catchments
from cabledger.network.communities import communities
from cabledger.network.flow_rank import flow_rank
from cabledger.network.travel_times import travel_times
from cabledger.sources.dataset import Dataset


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank locations by PageRank over passenger flows."""
    return flow_rank(Dataset(spark, folder).clean_trips())


def zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return shortest travel times between locations, including pairs with no direct trips."""
    return travel_times(Dataset(spark, folder).clean_trips())


def zone_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Group locations into catchments by following their most frequent destinations."""
    return catchments(Dataset(spark, folder).clean_trips())


def zone_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group locations into service areas using Louvain community detection."""
    return communities(Dataset(spark, folder).clean_trips())


def route_matrix_balancing(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the loaded months' route counts to January's pickup and dropoff totals."""
    dataset = Dataset(spark, folder)
    return balance_routes(
        dataset.clean_trips(), dataset.clean_trips_of(dataset.january)
    )
