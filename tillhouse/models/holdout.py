"""Date offsets relative to the latest sale, used to hold out the most recent days from training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.current import with_sale_dates, latest_day


def with_days_ago(sales: DataFrame) -> DataFrame:
    """Keep sales with a parseable date and add `days_ago`, which is 0 on the latest sale date."""
    return with_sale_dates(sales).withColumn(
        "days_ago", F.datediff(latest_day(sales), "sale_day")
    )
