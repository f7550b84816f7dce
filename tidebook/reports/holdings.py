"""Reports on in-house and external client holdings, using the latest snapshot for each custody type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import WEALTH_TYPE, mean, sum_or_zero
from tidebook.operators.latest import filter_to_latest, first_per_key
from tidebook.operators.shares import with_percent_of_total
from tidebook.plans.inputs import load
from tidebook.sources.landed import HOLDINGS


def get_latest_positions(holdings: DataFrame, custody: str) -> DataFrame:
    """Return the latest snapshot of positions for the given custody type ('house' or 'external')."""
    return filter_to_latest(holdings.where(F.col("custody") == custody), "as_of")


def _sum_net_value(alias: str = "net_value") -> Column:
    return sum_or_zero("net_value", WEALTH_TYPE).alias(alias)


def _count_distinct(column: str, alias: str) -> Column:
    return F.count_distinct(column).alias(alias)


def compute_product_mix(positions: DataFrame) -> DataFrame:
    """Compute net value per client and product, with its share of the client's portfolio."""
    by_client_product = positions.where("client_id IS NOT NULL").groupBy(
        "client_id", "product"
    )
    return with_percent_of_total(
        by_client_product.agg(_count_distinct("asset", "assets"), _sum_net_value()),
        "net_value",
        within=["client_id"],
    )


def find_concentrations(positions: DataFrame, above: int) -> DataFrame:
    """Find adviser-issuer pairs whose total exposure exceeds the `above` threshold."""
    by_adviser_issuer = positions.where("issuer IS NOT NULL").groupBy(
        "adviser_code", "issuer"
    )
    return by_adviser_issuer.agg(
        _count_distinct("client_id", "clients"), _sum_net_value("exposure")
    ).where(F.col("exposure") > above)


def compute_market_shares(positions: DataFrame) -> DataFrame:
    """Compute position, client and adviser counts, net value and share of total value per institution."""
    institution_totals = positions.groupBy("institution").agg(
        F.count("*").alias("positions"),
        _count_distinct("client_id", "clients"),
        _count_distinct("adviser_code", "advisers"),
        _sum_net_value(),
    )
    return with_percent_of_total(institution_totals, "net_value")


def summarise_positions(positions: DataFrame, *group_columns: str) -> DataFrame:
    """Compute client and position counts, total net value and mean position value per group."""
    return positions.groupBy(*group_columns).agg(
        _count_distinct("client_id", "clients"),
        F.count("*").alias("positions"),
        _sum_net_value(),
        mean("net_value").alias("mean_position"),
    )


def find_largest_portfolios(positions: DataFrame, places: int) -> DataFrame:
    """Return the top `places` clients by total net value, with their institution and product counts.

    Each client is attributed to the adviser with the largest share of that value, with ties broken by the
    lowest adviser code. The adviser is null if none of the client's positions has one.
    """
    client_positions = positions.dropna(subset="client_id")
    portfolios = client_positions.groupBy("client_id").agg(
        _sum_net_value(),
        _count_distinct("institution", "institutions"),
        _count_distinct("product", "products"),
    )
    adviser_totals = (
        client_positions.dropna(subset="adviser_code")
        .groupBy("client_id", "adviser_code")
        .agg(_sum_net_value())
    )
    primary_advisers = first_per_key(
        adviser_totals, ["client_id"], [-F.col("net_value"), "adviser_code"]
    ).drop("net_value")
    top_portfolios = (
        portfolios.join(primary_advisers, "client_id", "left")
        .orderBy(F.desc("net_value"), "client_id")
        .limit(places)
    )
    return top_portfolios.select(
        "client_id", "adviser_code", "net_value", "institutions", "products"
    )


def product_mix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each client's latest in-house portfolio by product."""
    return compute_product_mix(
        get_latest_positions(*load(spark, data_dir, out_dir, HOLDINGS), "house")
    )


def issuer_concentration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    above: int = 1_000_000,
) -> DataFrame:
    """Report the issuers to which each adviser's clients have a total in-house exposure greater than `above`."""
    return find_concentrations(
        get_latest_positions(*load(spark, data_dir, out_dir, HOLDINGS), "house"), above
    )


def external_market_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each competing institution's share of clients' external holdings."""
    return compute_market_shares(
        get_latest_positions(*load(spark, data_dir, out_dir, HOLDINGS), "external")
    )


def product_volumes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report in-house and external holdings by product and sub-product."""
    (holdings,) = load(spark, data_dir, out_dir, HOLDINGS)
    positions = get_latest_positions(holdings, "house").unionByName(
        get_latest_positions(holdings, "external")
    )
    return summarise_positions(positions, "custody", "product", "sub_product")


def external_wealth_by_adviser(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report clients' external holdings per adviser."""
    positions = get_latest_positions(
        *load(spark, data_dir, out_dir, HOLDINGS), "external"
    )
    return summarise_positions(
        positions.where("adviser_code IS NOT NULL"), "adviser_code"
    )


def top_external_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, places: int = 100
) -> DataFrame:
    """Report the top `places` clients by external holdings."""
    return find_largest_portfolios(
        get_latest_positions(*load(spark, data_dir, out_dir, HOLDINGS), "external"),
        places,
    )
