"""Domain constants: collections, topics, statuses, tiers and default values."""

ORDERS = "orders"
CUSTOMERS = "customers"

# CDC topic for each collection.
ORDER_TOPIC = "orders-cdc"
CUSTOMER_TOPIC = "customers-cdc"
TOPIC_BY_COLLECTION = {ORDERS: ORDER_TOPIC, CUSTOMERS: CUSTOMER_TOPIC}

# Operations whose message carries the full document image, and the subset loaded into the warehouse.
IMAGE_OPERATIONS = ("insert", "update", "replace")
LOADED_OPERATIONS = ("insert", "update")

# Order statuses in lifecycle order.
STATUS_FLOW = ("pending", "processing", "shipped", "delivered")
OPEN_STATUSES = STATUS_FLOW[:-1]
DELIVERED = STATUS_FLOW[-1]
NEXT_STATUS = dict(zip(STATUS_FLOW, STATUS_FLOW[1:]))

# Customer tiers, lowest to highest.
TIERS = ("Bronze", "Silver", "Gold", "Diamond")

# Defaults for fields missing from a document. An explicit null is never replaced.
DEFAULT_NAME = "Unknown"
DEFAULT_TIER = "Bronze"
DEFAULT_STATUS = "unknown"
DEFAULT_AMOUNT = 0
FIELD_DEFAULTS = {
    "amount": DEFAULT_AMOUNT,
    "status": DEFAULT_STATUS,
    "name": DEFAULT_NAME,
    "tier": DEFAULT_TIER,
}

# Business keys are a prefix plus a number. If there are no orders yet, numbering starts at FIRST_ORDER_NUMBER.
ORDER_PREFIX = "ORDER-"
CUSTOMER_PREFIX = "CUSTOMER-"
FIRST_ORDER_NUMBER = 100_000
