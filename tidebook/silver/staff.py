"""Staff and adviser dimensions, with point-in-time lookup of a person's organisational unit.

Each person's memberships are stored as a small array column. A fact row can then resolve its unit with one
equi-join and one expression, and overlapping memberships cannot cause join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.periods import OPEN_END_DATE, as_column
from tidebook.operators.latest import first_per_key
from tidebook.plans.catalog import Table
from tidebook.sources.landed import ORG_UNITS, PEOPLE

NO_UNIT = "Sem estrutura"


def explode_memberships(units: DataFrame) -> DataFrame:
    """Explode each unit's `members` into one row per membership, dropping those without a person or entry date."""
    return units.select("unit_id", "unit_name", F.inline("members")).dropna(
        subset=["crm_id", "entered_on"]
    )


def build_staff(people: DataFrame, units: DataFrame) -> DataFrame:
    """Add each person's `career`: an array of memberships in precedence order, by latest entry date then lowest unit.

    Memberships with identical dates are deduplicated to the lowest unit, as only that one can ever be selected.
    The array size is therefore bounded by the number of distinct date ranges.
    """
    memberships = explode_memberships(units).withColumn(
        "left_on", F.coalesce("left_on", F.lit(OPEN_END_DATE))
    )
    deduplicated = first_per_key(
        memberships, ["crm_id", "entered_on", "left_on"], ["unit_id"]
    )
    membership_struct = F.struct(
        -F.unix_date("entered_on"), "unit_id", "unit_name", "entered_on", "left_on"
    )
    careers = deduplicated.groupBy("crm_id").agg(
        F.sort_array(F.collect_list(membership_struct)).alias("career")
    )
    return people.join(careers, "crm_id", "left")


def build_advisers(people: DataFrame, units: DataFrame) -> DataFrame:
    """Build one staff row per adviser code, keeping the lowest `crm_id` when several people share a code."""
    advisers = first_per_key(
        people.where("adviser_code IS NOT NULL"), ["adviser_code"], ["crm_id"]
    )
    return build_staff(advisers, units)


def membership_as_of(day: Column | str) -> Column:
    """Return the `career` membership in effect on `day` as a struct with `unit_id` and `unit_name`, or null."""
    day = as_column(day)
    return F.get(
        F.filter(
            "career",
            lambda membership: day.between(membership.entered_on, membership.left_on),
        ),
        0,
    )


def current_membership() -> Column:
    """Return the open-ended membership in the `career` column, or null."""
    return membership_as_of(F.lit(OPEN_END_DATE))


STAFF = Table("staff", build_staff, (PEOPLE, ORG_UNITS), key=("crm_id",))
ADVISERS = Table(
    "advisers", build_advisers, (PEOPLE, ORG_UNITS), key=("adviser_code",), shared=True
)
