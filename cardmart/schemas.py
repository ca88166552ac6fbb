"""Column layouts of the raw exports and of the modelled tables."""

from pyspark.sql import types as T

RAW_STORE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("typology", T.StringType()),
    T.StructField("customer_id", T.LongType()),
])

RAW_DEVICE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.LongType()),
    T.StructField("store_id", T.LongType()),
])

RAW_TRANSACTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_sku", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 0)),
    T.StructField("status", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("cvv", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("happened_at", T.TimestampNTZType()),
])

RAW_SCHEMAS = {"store": RAW_STORE, "device": RAW_DEVICE, "transaction": RAW_TRANSACTION}

#: Columns that staging requires per raw table, in table column order.
REQUIRED_COLUMNS = {
    "store": ["id", "created_at", "customer_id"],
    "device": ["id", "store_id"],
    "transaction": ["id", "device_id", "created_at"],
}

TRANSACTION_DIM_COLUMNS = [
    "id", "category_name", "amount", "status", "card_number", "cvv",
    "created_at", "happened_at", "loaded_at",
]

STORE_DIM_COLUMNS = [
    "id", "name", "address", "city", "country", "typology", "created_at", "loaded_at",
]

FACT_KEYS = ["transaction_id", "store_id", "customer_id", "device_id", "product_id"]

FACT_COLUMNS = FACT_KEYS + [
    "transaction_category_name", "transaction_amount", "transaction_last_status",
    "transaction_card_number", "transaction_cvv", "transaction_created_at",
    "transaction_happened_at", "store_name", "store_address", "store_city",
    "store_country", "store_typology", "store_created_at", "device_type",
    "product_sku", "product_name", "loaded_at",
]

STORE_COLUMNS = [
    "store_id", "store_created_at", "store_name", "store_address", "store_city",
    "store_country", "store_typology",
]

STORE_MART_COLUMNS = STORE_COLUMNS + [
    "minutes_to_fifth_accepted_transaction", "nr_accepted_transactions",
    "total_accepted_transactions_amount", "first_accepted_transaction_happened_at",
    "loaded_at",
]
