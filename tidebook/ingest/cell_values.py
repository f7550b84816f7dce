"""Show each cleaning rule's output for every distinct cell value, to help debug values that load incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions import cells
from tidebook.sources.landed import DROP_FILES

CLEANING_RULES = (
    cells.as_trimmed,
    cells.as_text,
    cells.as_code,
    cells.as_id,
    cells.as_date,
    cells.as_number,
    cells.as_money,
    cells.as_flag,
)


def apply_cleaning_rules(lines_df: DataFrame) -> DataFrame:
    """Return one row per distinct non-null cell value, with its occurrence count and one column per rule."""
    value_counts_df = (
        lines_df.select(F.explode("cells").alias("cell"))
        .dropna()
        .groupBy("cell")
        .agg(F.count("*").alias("uses"))
    )
    return value_counts_df.withColumns(
        {rule.__name__: rule("cell") for rule in CLEANING_RULES}
    )


def parse_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cleaning rules to every distinct cell value in the drop zone files."""
    return apply_cleaning_rules(DROP_FILES.read(spark, data_dir))
