"""Synthetic customers and orders for load tests. Output is deterministic for a seed, regardless of partitioning."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit, sequence

from ordertide.domain import CUSTOMER_PREFIX, ORDER_PREFIX, TIERS
from ordertide.functions import draws
from ordertide.functions.values import business_key
from ordertide.operators.ordered import add_row_numbers
from ordertide.plans.shop import as_new_documents
from ordertide.sources.tables import Table

# Fictional names.
FIRST_NAMES = (
    "Arvel",
    "Brisa",
    "Corwen",
    "Delmi",
    "Eskar",
    "Fiorel",
    "Galven",
    "Hesper",
    "Ilvra",
    "Jorund",
    "Kesla",
)
LAST_NAMES = (
    "Ashvale",
    "Brenmor",
    "Caldrin",
    "Dunwar",
    "Elmsend",
    "Farroby",
    "Glenmar",
    "Holwen",
    "Ivesk",
    "Juniver",
)

# The range of order amounts, and the share of seeded orders in each status.
MIN_AMOUNT = 10.0
MAX_AMOUNT = 500.0
STATUS_WEIGHTS = {
    "pending": 0.05,
    "processing": 0.15,
    "shipped": 0.20,
    "delivered": 0.60,
}


def seed_customers(
    customers: Table, count: int, seed: int, clock: datetime | None = None
) -> None:
    """Overwrite the collection with CUSTOMER-1 to CUSTOMER-<count>, sampling names and tiers uniformly."""

    def random_choice(salt: str, options: tuple[str, ...]):
        return draws.choice(draws.uniform(seed, salt, "id"), options)

    new_customers = customers.spark.range(1, count + 1).withColumns(
        {
            "customer_id": business_key(CUSTOMER_PREFIX, col("id")),
            "name": concat_ws(
                " ",
                random_choice("first name", FIRST_NAMES),
                random_choice("last name", LAST_NAMES),
            ),
            "tier": random_choice("tier", TIERS),
        }
    )
    customers.replace(as_new_documents(new_customers, "id", customers, clock))


def seed_orders(
    orders: Table,
    customers: DataFrame,
    orders_per_customer: int,
    seed: int,
    clock: datetime | None = None,
) -> None:
    """Overwrite the collection with 1 to `orders_per_customer` + 2 orders per customer ID, numbered from ORDER-1."""
    order_count = draws.uniform_int(
        draws.uniform(seed, "orders", "customer_id"), 1, orders_per_customer + 2
    )
    customer_ids = customers.select("customer_id").dropna().distinct()
    order_slots = customer_ids.withColumn(
        "slot", explode(sequence(lit(1), order_count))
    )
    key_columns = ["customer_id", "slot"]
    amount = MIN_AMOUNT + (MAX_AMOUNT - MIN_AMOUNT) * draws.uniform(
        seed, "amount", *key_columns
    )
    new_orders = add_row_numbers(order_slots, key_columns, "index").withColumns(
        {
            "order_id": business_key(ORDER_PREFIX, col("index") + 1),
            "amount": F.round(amount, 2),
            "status": draws.weighted_choice(
                draws.uniform(seed, "status", *key_columns), STATUS_WEIGHTS
            ),
        }
    )
    orders.replace(as_new_documents(new_orders, "index", orders, clock))
