"""Goal reports: indicator weights and target growth per person."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import MONEY_TYPE, growth_pct, sum_or_zero
from tidebook.functions.periods import year_part
from tidebook.goals.assignments import PERSON_INDICATOR_KEY, CURRENT_ASSIGNMENTS
from tidebook.goals.indicators import INDICATOR_DIM
from tidebook.goals.targets import TARGETS
from tidebook.operators.joins import join_dimension
from tidebook.plans.inputs import load


def summarise_weights(assignments: DataFrame, indicators: DataFrame) -> DataFrame:
    """List CARD indicators per person and quarter by descending weight, and check that the weights sum to 100."""
    card_codes = indicators.where("indicator_type = 'CARD'").select("indicator_code")
    card_assignments = join_dimension(
        assignments, card_codes, ["indicator_code"], "left_semi"
    )
    # The collected list is bounded by the size of the indicator catalogue.
    sorted_indicators = F.sort_array(
        F.collect_list(F.struct(-F.col("weight"), "indicator_code"))
    )
    return card_assignments.groupBy("crm_id", "quarter").agg(
        sorted_indicators["indicator_code"].alias("indicators"),
        sum_or_zero("weight").alias("weight_sum"),
        F.expr(
            "CASE sign(sum(weight) - 100) WHEN 0 THEN 'ok' WHEN 1 THEN 'over' ELSE 'under' END AS status"
        ),
    )


def compute_target_growth(targets: DataFrame) -> DataFrame:
    """Compute each target's growth over the previous target, and year-over-year growth of the annual total."""
    person_indicator_window = Window.partitionBy(*PERSON_INDICATOR_KEY)
    year_window = person_indicator_window.orderBy(year_part("yyyymm"))
    return targets.select(
        *PERSON_INDICATOR_KEY,
        "yyyymm",
        "target_value",
        growth_pct(
            "target_value",
            F.lag("target_value").over(person_indicator_window.orderBy("yyyymm")),
        ).alias("mom_pct"),
        F.sum("target_value")
        .over(year_window.rangeBetween(0, 0))
        .cast(MONEY_TYPE)
        .alias("year_target"),
        F.sum("target_value")
        .over(year_window.rangeBetween(-1, -1))
        .cast(MONEY_TYPE)
        .alias("prev_year_target"),
    ).withColumn("yoy_pct", growth_pct("year_target", "prev_year_target"))


def assignment_weight_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each person's scored indicators per quarter and whether their weights sum to 100."""
    return summarise_weights(
        *load(spark, data_dir, out_dir, CURRENT_ASSIGNMENTS, INDICATOR_DIM)
    )


def target_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report month-over-month and year-over-year target growth per person and indicator."""
    return compute_target_growth(*load(spark, data_dir, out_dir, TARGETS))
