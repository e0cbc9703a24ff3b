"""Monthly cohort retention of raters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.functions.nulls import all_not_null
from cabinreel.functions.times import epoch_to_timestamp, utc_date
from cabinreel.sources.tables import read_table


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the UTC month of a user's first rating.

    Every event with a timestamp counts as activity. The number of calendar months bounds both a
    user's collected list and a cohort's window partition.
    """
    return (
        events.filter(all_not_null("epoch_s"))
        .select(
            "user_id", F.trunc(utc_date(epoch_to_timestamp()), "month").alias("month")
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            F.min("month").alias("cohort_month"),
            F.collect_list("month").alias("months"),
        )
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .select("cohort_month", "months_since", "cohort_users", "active_users")
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention over time for each monthly cohort of new raters."""
    return compute_cohort_retention(read_table(spark, data_dir, "ratings"))
