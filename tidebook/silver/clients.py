"""The client dimension, and deduplication to one register record per client and one snapshot per client and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.operators.latest import first_per_key, last_per_key
from tidebook.plans.catalog import Table
from tidebook.plans.rebuild import Rebuild
from tidebook.sources.landed import CLIENT_REGISTER, CLIENT_SNAPSHOTS

UNDEFINED = "Não definido"
# Number of digits in the tax ID of an individual (CPF) and of a company (CNPJ).
CPF_LENGTH = 11
CNPJ_LENGTH = 14


def build_current_register(register: DataFrame) -> DataFrame:
    """Return each client's latest register record, breaking ties within a load by the greatest column values."""
    return last_per_key(
        register.where("client_id IS NOT NULL"), ["client_id"], ["loaded_at"]
    )


def deduplicate_daily_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and deduplicate to one row per client and day, keeping the lowest adviser code."""
    projected = snapshots.select("client_id", "snap_date", "adviser_code", *columns)
    return first_per_key(projected, ["client_id", "snap_date"], ["adviser_code"])


def normalise_tax_id(length: int) -> Column:
    """Strip punctuation from `tax_id`, returning null unless the result has `length` characters."""
    stripped = F.translate("tax_id", ".-/", "")
    return F.when(F.length(stripped) == length, stripped)


def build_client_dim(snapshots: DataFrame, current_register: DataFrame) -> DataFrame:
    """Build one row per client that appears in any snapshot, from their latest snapshot and register record."""
    attributes = snapshots.select(
        "client_id",
        "snap_date",
        "adviser_code",
        "birth_date",
        "sex",
        "profession",
        "signup_date",
    )
    latest = first_per_key(
        attributes, ["client_id"], [-F.unix_date("snap_date"), "adviser_code"]
    )
    contacts = current_register.select(
        "client_id",
        "client_name",
        "phone",
        "email",
        normalise_tax_id(CPF_LENGTH).alias("cpf"),
        normalise_tax_id(CNPJ_LENGTH).alias("cnpj"),
    )
    client_type = (
        F.when(F.isnotnull("cpf"), "PF")
        .when(F.isnotnull("cnpj"), "PJ")
        .otherwise(UNDEFINED)
    )
    return latest.join(contacts, "client_id", "left").select(
        "client_id",
        F.coalesce("client_name", F.col("client_id").cast("string")).alias(
            "client_name"
        ),
        "phone",
        "email",
        "cpf",
        "cnpj",
        client_type.alias("client_type"),
        "birth_date",
        F.upper("sex").alias("sex"),
        "profession",
        "signup_date",
    )


def build_client_spans(
    snapshots: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return each client's first and last snapshot and sign-up dates, merged with the `stored` spans if given."""
    agg_funcs = {
        "first_seen": F.min,
        "last_seen": F.max,
        "first_signup": F.min,
        "last_signup": F.max,
    }
    dates = snapshots.select(
        "client_id", "snap_date", "snap_date", "signup_date", "signup_date"
    )
    combined = (
        dates.toDF("client_id", *agg_funcs) if stored is None else stored.union(dates)
    )
    return combined.groupBy("client_id").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def count_client_mix(clients: DataFrame) -> DataFrame:
    """Count clients by type and sex."""
    return clients.groupBy("client_type", "sex").agg(F.count("*").alias("clients"))


CURRENT_REGISTER = Table(
    "current_register", build_current_register, (CLIENT_REGISTER,), key=("client_id",)
)
CLIENT_SPANS = Table(
    "client_spans", build_client_spans, (CLIENT_SNAPSHOTS,), key=("client_id",)
)
CLIENT_DIM = Table(
    "client_dim",
    build_client_dim,
    (CLIENT_SNAPSHOTS, CURRENT_REGISTER),
    key=("client_id",),
)
CLIENT_DIM_JOB = Rebuild(
    CLIENT_DIM, reports=(Table("client_mix", count_client_mix, (CLIENT_DIM,)),)
)


def client_dim(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the client dimension, and report its counts by client type and sex."""
    return CLIENT_DIM_JOB.run(spark, data_dir, out_dir)
