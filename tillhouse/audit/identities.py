"""Identity resolution: group customer IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import trim_to_null
from tillhouse.operators.components import connected_components
from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.session import materialize


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each customer's `person_id` and that person's number of `accounts`.

    Customers match on email, or on name and birth date, ignoring case and leading or trailing spaces.
    Each connected component of the match graph is one person, identified by its lowest customer ID.
    """
    email, name = (
        F.lower(trim_to_null(F.col(column))) for column in ("email", "customer")
    )
    email_key = F.concat(F.lit("email "), email)
    name_dob_key = F.concat(F.lit("born "), F.col("birth_date").cast("string"), name)
    accounts = materialize(
        customers.select("customer_id", F.array(email_key, name_dob_key).alias("marks"))
    )

    # Link customers to the lowest ID that shares their match key, so each needs only one edge per key.
    match_keys = accounts.select(
        F.col("customer_id").alias("node"), F.explode("marks").alias("mark")
    ).dropna()
    edges = match_keys.join(
        aggregate_by_key(match_keys, ["mark"], F.min("node").alias("other")), "mark"
    )
    components = connected_components(edges).toDF("customer_id", "person_id")

    extra_account_counts = aggregate_by_key(
        components, ["person_id"], F.count("*").alias("further_accounts")
    )
    return (
        accounts.join(components, "customer_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "customer_id"))
        .join(extra_account_counts, "person_id", "left")
        .select(
            "customer_id",
            "person_id",
            (F.zeroifnull("further_accounts") + 1).alias("accounts"),
        )
    )
