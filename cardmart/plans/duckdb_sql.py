"""Plain-SQL statements of what the model's tables and answers hold.

Each constant is a single DuckDB query over the raw export tables
(``pay_stores``, ``pay_devices``, ``pay_transactions``, ``txn_reexport``)
registered as views.  They restate the rules independently of the Spark
plans, with the default cutoff and a fixed run time, and the test suite
compares each Spark job with its statement.

DuckDB differences handled here: no ``initcap`` (words are rebuilt from
``regexp_extract_all``), ``regexp_replace`` needs the ``'g'`` flag, decimal
division returns a double (shares are computed in integer millionths and
rounded half away from zero), and ascending sorts put NULLs last unless told.
"""

CUTOFF = "DATE '2022-10-01'"
RUN_TS = "TIMESTAMP '2023-02-15 00:00:00'"


def _hash(expr: str) -> str:
    return f"('0x' || substr(sha256({expr}), 1, 15))::BIGINT"


def _label(expr: str) -> str:
    stripped = f"regexp_replace({expr}, '[^0-9A-Za-z :^]', '', 'g')"
    words = f"regexp_extract_all({stripped}, '[^ :^]+|[ :^]')"
    return (f"COALESCE(array_to_string(list_transform({words}, "
            f"lambda w: upper(w[1]) || lower(w[2:])), ''), 'Unknown')")


def _share(num: str, den: str) -> str:
    """num / den rounded half away from zero to 6 places, as DECIMAL(38,6)."""
    a, t = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    millionths = (f"sign({a}) * sign({t}) * ((2000000 * abs({a}) + abs({t})) "
                  f"// (2 * abs({t})))")
    return f"(CAST({millionths} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(38,6)))"


STAGE_DEVICES_SQL = """
SELECT DISTINCT id, COALESCE(CAST(type AS VARCHAR), 'Unknown') AS type, store_id
FROM pay_devices WHERE id IS NOT NULL AND store_id IS NOT NULL
"""

STAGE_STORES_SQL = f"""
SELECT DISTINCT id, name, {_hash("COALESCE(address, 'Unknown')")} AS address,
       COALESCE(city, 'Unknown') AS city, COALESCE(country, 'Unknown') AS country,
       created_at, COALESCE(typology, 'Unknown') AS typology, customer_id
FROM pay_stores
WHERE id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL
"""


def _stage_transactions(table: str) -> str:
    card = _hash("COALESCE(regexp_replace(card_number, '[^A-Za-z0-9]', '', 'g'), 'Unknown')")
    return f"""
SELECT DISTINCT id, device_id, {_label("product_name")} AS product_name,
       COALESCE(product_sku, 'Unknown') AS product_sku,
       {_label("category_name")} AS category_name,
       COALESCE(amount, -9999)::DECIMAL(38,0) AS amount, status,
       {card} AS card_number,
       {_hash("CAST(COALESCE(cvv, -9999) AS VARCHAR)")} AS cvv,
       created_at, COALESCE(happened_at, created_at) AS happened_at
FROM {table}
WHERE id IS NOT NULL AND device_id IS NOT NULL AND created_at IS NOT NULL
"""


STAGE_TRANSACTIONS_SQL = _stage_transactions("pay_transactions")

_DIM_TRANSACTIONS_BODY = f"""
SELECT DISTINCT id, category_name, amount, status, CAST(card_number AS BIGINT) AS card_number,
       cvv, created_at, happened_at, {RUN_TS} AS loaded_at
FROM stg_transactions WHERE CAST(happened_at AS DATE) >= {CUTOFF}
"""

#: The staging, dimension, bridge and fact layers as common table expressions.
MODEL_CTES = f"""
WITH stg_devices AS ({STAGE_DEVICES_SQL}),
stg_stores AS ({STAGE_STORES_SQL}),
stg_transactions AS ({STAGE_TRANSACTIONS_SQL}),
dim_customers AS (
  SELECT customer_id AS id, MIN(created_at) AS created_at, {RUN_TS} AS loaded_at
  FROM stg_stores WHERE CAST(created_at AS DATE) >= {CUTOFF} GROUP BY customer_id),
dim_devices AS (SELECT DISTINCT id, type, {RUN_TS} AS loaded_at FROM stg_devices),
kept_pairs AS (
  SELECT t.*, d.store_id AS store_id_of_device,
         CAST(d.store_id AS VARCHAR) || t.product_sku || t.product_name AS product_id
  FROM stg_transactions t JOIN stg_devices d ON t.device_id = d.id
  WHERE CAST(t.happened_at AS DATE) >= {CUTOFF}),
dim_products AS (SELECT DISTINCT product_id AS id, product_sku, product_name FROM kept_pairs),
dim_stores AS (
  SELECT DISTINCT id, name, address, city, country, typology, created_at, {RUN_TS} AS loaded_at
  FROM stg_stores WHERE CAST(created_at AS DATE) >= {CUTOFF}),
dim_transactions AS ({_DIM_TRANSACTIONS_BODY}),
bridge_device_transactions AS (
  SELECT DISTINCT id AS transaction_id, device_id FROM stg_transactions
  WHERE CAST(happened_at AS DATE) >= {CUTOFF}),
bridge_product_transactions AS (
  SELECT DISTINCT id AS transaction_id, product_id FROM kept_pairs),
bridge_store_customers AS (
  SELECT DISTINCT id AS store_id, customer_id FROM stg_stores
  WHERE CAST(created_at AS DATE) >= {CUTOFF}),
bridge_store_devices AS (SELECT DISTINCT id AS device_id, store_id FROM stg_devices),
bridge_store_products AS (
  SELECT DISTINCT product_id, store_id_of_device AS store_id FROM kept_pairs),
store_side AS (
  SELECT tr.id AS transaction_id, str.id AS store_id, ct.id AS customer_id, dv.id AS device_id,
         tr.category_name AS transaction_category_name, tr.amount AS source_amount,
         tr.status AS transaction_last_status, tr.card_number AS transaction_card_number,
         tr.cvv AS transaction_cvv, tr.created_at AS transaction_created_at,
         tr.happened_at AS transaction_happened_at, str.name AS store_name,
         str.address AS store_address, str.city AS store_city, str.country AS store_country,
         str.typology AS store_typology, str.created_at AS store_created_at,
         dv.type AS device_type
  FROM dim_stores str
  JOIN bridge_store_customers bsc ON str.id = bsc.store_id
  JOIN dim_customers ct ON ct.id = bsc.customer_id
  JOIN bridge_store_devices bsd ON str.id = bsd.store_id
  JOIN dim_devices dv ON dv.id = bsd.device_id
  JOIN bridge_device_transactions bdt ON dv.id = bdt.device_id
  JOIN dim_transactions tr ON tr.id = bdt.transaction_id
  WHERE CAST(tr.happened_at AS DATE) >= {CUTOFF}),
written_rows AS (
  SELECT s.*, pd.id AS product_id, pd.product_sku, pd.product_name,
         SUM(s.source_amount) OVER (PARTITION BY pd.id) AS product_total
  FROM store_side s
  JOIN bridge_store_products bsp ON s.store_id = bsp.store_id
  JOIN dim_products pd ON pd.id = bsp.product_id),
fact_as_written AS (
  SELECT DISTINCT transaction_id, store_id, customer_id, device_id, product_id,
         transaction_category_name,
         CASE WHEN product_total <> 0 THEN {_share("source_amount", "product_total")} END
           AS transaction_amount,
         transaction_last_status, transaction_card_number, transaction_cvv,
         transaction_created_at, transaction_happened_at, store_name, store_address,
         store_city, store_country, store_typology, store_created_at, device_type,
         product_sku, product_name, {RUN_TS} AS loaded_at
  FROM written_rows),
allocated_rows AS (
  SELECT s.*, pd.id AS product_id, pd.product_sku, pd.product_name,
         COUNT(DISTINCT pd.id) OVER (PARTITION BY s.transaction_id) AS products
  FROM store_side s
  JOIN bridge_product_transactions bpt ON bpt.transaction_id = s.transaction_id
  JOIN bridge_store_products bsp ON bsp.product_id = bpt.product_id AND bsp.store_id = s.store_id
  JOIN dim_products pd ON pd.id = bsp.product_id),
fact_allocated_src AS (
  SELECT DISTINCT transaction_id, store_id, customer_id, device_id, product_id,
         transaction_category_name, {_share("source_amount", "products")} AS transaction_amount,
         transaction_last_status, transaction_card_number, transaction_cvv,
         transaction_created_at, transaction_happened_at, store_name, store_address,
         store_city, store_country, store_typology, store_created_at, device_type,
         product_sku, product_name, {RUN_TS} AS loaded_at, source_amount
  FROM allocated_rows),
fact_allocated AS (SELECT * EXCLUDE (source_amount) FROM fact_allocated_src),
written_ordered AS (
  SELECT *, LEAD(transaction_happened_at, 5) OVER w AS fifth,
         MIN(transaction_happened_at) OVER (PARTITION BY store_id) AS min_time
  FROM fact_as_written
  WINDOW w AS (PARTITION BY store_id ORDER BY transaction_happened_at ASC NULLS FIRST,
    transaction_id ASC NULLS FIRST, product_id ASC NULLS FIRST, store_id ASC NULLS FIRST,
    customer_id ASC NULLS FIRST, device_id ASC NULLS FIRST,
    transaction_category_name ASC NULLS FIRST, transaction_amount ASC NULLS FIRST,
    transaction_last_status ASC NULLS FIRST, transaction_card_number ASC NULLS FIRST,
    transaction_cvv ASC NULLS FIRST, transaction_created_at ASC NULLS FIRST,
    store_name ASC NULLS FIRST, store_address ASC NULLS FIRST, store_city ASC NULLS FIRST,
    store_country ASC NULLS FIRST, store_typology ASC NULLS FIRST,
    store_created_at ASC NULLS FIRST, device_type ASC NULLS FIRST, product_sku ASC NULLS FIRST,
    product_name ASC NULLS FIRST, loaded_at ASC NULLS FIRST)),
written_minutes AS (
  SELECT store_id, MIN(date_diff('minute', transaction_happened_at, fifth)) AS minutes
  FROM written_ordered
  WHERE transaction_last_status = 'accepted' AND transaction_happened_at = min_time
  GROUP BY store_id),
store_performance AS (
  SELECT f.store_id, store_created_at, store_name, store_address, store_city, store_country,
         store_typology, MAX(m.minutes) AS minutes_to_fifth_accepted_transaction,
         COUNT(DISTINCT CASE WHEN transaction_last_status = 'accepted' THEN transaction_id END)
           AS nr_accepted_transactions,
         SUM(CASE WHEN transaction_last_status = 'accepted' THEN transaction_amount END)
           AS total_accepted_transactions_amount,
         MIN(CASE WHEN transaction_last_status = 'accepted' THEN transaction_happened_at END)
           AS first_accepted_transaction_happened_at,
         {RUN_TS} AS loaded_at
  FROM fact_as_written f LEFT JOIN written_minutes m ON f.store_id = m.store_id
  GROUP BY f.store_id, store_created_at, store_name, store_address, store_city, store_country,
           store_typology),
device_rows AS (
  SELECT DISTINCT device_type, device_id, store_id, transaction_happened_at,
         transaction_last_status,
         100 * CAST(transaction_amount AS DOUBLE)
           / NULLIF(CAST(SUM(transaction_amount) OVER (PARTITION BY device_type) AS DOUBLE), 0)
           AS ratio
  FROM fact_as_written),
device_performance AS (
  SELECT device_type, COUNT(DISTINCT store_id) AS nr_stores_is_in,
         ROUND(SUM(ratio), 2) AS ratio_transactions,
         MIN(transaction_happened_at) AS first_transaction_at,
         MAX(transaction_happened_at) AS last_transaction_at
  FROM device_rows GROUP BY device_type),
accepted_pairs AS (
  SELECT DISTINCT store_id, transaction_id, transaction_happened_at FROM fact_allocated
  WHERE transaction_last_status = 'accepted'),
numbered_pairs AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id
                               ORDER BY transaction_happened_at, transaction_id) AS rn
  FROM accepted_pairs),
minutes_to_nth AS (
  SELECT s.store_id,
         date_diff('minute', MIN(CASE WHEN rn = 1 THEN transaction_happened_at END),
                   MAX(CASE WHEN rn = 5 THEN transaction_happened_at END)) AS minutes
  FROM (SELECT DISTINCT store_id FROM fact_allocated) s
  LEFT JOIN numbered_pairs p ON s.store_id = p.store_id
  GROUP BY s.store_id),
store_performance_allocated AS (
  SELECT f.store_id, store_created_at, store_name, store_address, store_city, store_country,
         store_typology, MAX(m.minutes) AS minutes_to_fifth_accepted_transaction,
         COUNT(DISTINCT CASE WHEN transaction_last_status = 'accepted' THEN transaction_id END)
           AS nr_accepted_transactions,
         CAST(ROUND(SUM(CASE WHEN transaction_last_status = 'accepted'
                             THEN transaction_amount END), 2) AS DECIMAL(38,2))
           AS total_accepted_transactions_amount,
         MIN(CASE WHEN transaction_last_status = 'accepted' THEN transaction_happened_at END)
           AS first_accepted_transaction_happened_at,
         {RUN_TS} AS loaded_at
  FROM fact_allocated f LEFT JOIN minutes_to_nth m ON f.store_id = m.store_id
  GROUP BY f.store_id, store_created_at, store_name, store_address, store_city, store_country,
           store_typology)
"""


def _from_model(select: str) -> str:
    return MODEL_CTES + select


DIM_CUSTOMERS_SQL = _from_model("SELECT * FROM dim_customers")
DIM_DEVICES_SQL = _from_model("SELECT * FROM dim_devices")
DIM_PRODUCTS_SQL = _from_model("SELECT * FROM dim_products")
DIM_STORES_SQL = _from_model("SELECT * FROM dim_stores")
DIM_TRANSACTIONS_SQL = _from_model("SELECT * FROM dim_transactions")
BRIDGE_DEVICE_TRANSACTIONS_SQL = _from_model("SELECT * FROM bridge_device_transactions")
BRIDGE_PRODUCT_TRANSACTIONS_SQL = _from_model("SELECT * FROM bridge_product_transactions")
BRIDGE_STORE_CUSTOMERS_SQL = _from_model("SELECT * FROM bridge_store_customers")
BRIDGE_STORE_DEVICES_SQL = _from_model("SELECT * FROM bridge_store_devices")
BRIDGE_STORE_PRODUCTS_SQL = _from_model("SELECT * FROM bridge_store_products")
FACT_AS_WRITTEN_SQL = _from_model("SELECT * FROM fact_as_written")
FACT_ALLOCATED_SQL = _from_model("SELECT * FROM fact_allocated")
STORE_PERFORMANCE_SQL = _from_model("SELECT * FROM store_performance")
DEVICE_PERFORMANCE_SQL = _from_model("SELECT * FROM device_performance")
MINUTES_TO_NTH_ACCEPTED_SQL = _from_model("SELECT * FROM minutes_to_nth")
STORE_PERFORMANCE_ALLOCATED_SQL = _from_model("SELECT * FROM store_performance_allocated")

DEVICE_TYPE_SHARE_SQL = _from_model("""
SELECT device_type,
       ROUND(100.0 * COUNT(DISTINCT transaction_id)
             / (SELECT COUNT(DISTINCT transaction_id) FROM fact_allocated
                WHERE transaction_last_status = 'accepted'), 2) AS perc_transactions
FROM fact_allocated WHERE transaction_last_status = 'accepted' GROUP BY device_type
""")


def _top_stores(mart: str) -> str:
    return _from_model(f"""
SELECT store_id, SUM(total_accepted_transactions_amount) AS amount FROM {mart}
GROUP BY store_id ORDER BY amount DESC NULLS LAST, store_id LIMIT 10
""")


def _avg_by_segment(mart: str) -> str:
    return _from_model(f"""
SELECT store_typology, store_country,
       AVG(CAST(total_accepted_transactions_amount AS DOUBLE)) AS avg_amount
FROM {mart} GROUP BY store_typology, store_country
""")


def _avg_minutes(mart: str) -> str:
    return _from_model(f"""
SELECT AVG(CAST(minutes_to_fifth_accepted_transaction AS DOUBLE))
         AS avg_minutes_to_fifth_accepted_transaction FROM {mart}
""")


def _top_products(fact: str) -> str:
    return _from_model(f"""
SELECT product_name, COUNT(transaction_id) AS transactions FROM {fact}
WHERE transaction_last_status = 'accepted'
GROUP BY product_name ORDER BY transactions DESC, product_name LIMIT 10
""")


TOP_STORES_SQL = _top_stores("store_performance")
TOP_STORES_ALLOCATED_SQL = _top_stores("store_performance_allocated")
AVG_AMOUNT_BY_SEGMENT_SQL = _avg_by_segment("store_performance")
AVG_AMOUNT_BY_SEGMENT_ALLOCATED_SQL = _avg_by_segment("store_performance_allocated")
AVG_MINUTES_TO_FIFTH_SQL = _avg_minutes("store_performance")
AVG_MINUTES_TO_FIFTH_ALLOCATED_SQL = _avg_minutes("store_performance_allocated")
TOP_PRODUCTS_SQL = _top_products("fact_as_written")
TOP_PRODUCTS_ALLOCATED_SQL = _top_products("fact_allocated")
DEVICE_TYPE_PERCENTAGE_SQL = _from_model("""
SELECT device_type, SUM(ratio_transactions) AS perc_transactions FROM device_performance
GROUP BY device_type
""")


# Analyses over the allocated fact ------------------------------------------------

_ACC = "transaction_last_status = 'accepted'"
_UNKNOWN_CARD = _hash("'Unknown'")
_MONEY0 = "CAST(0 AS DECIMAL(38,2))"


def _money(expr: str) -> str:
    return f"CAST(ROUND({expr}, 2) AS DECIMAL(38,2))"


def _seconds(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


_DAILY = f"""
daily AS (
  SELECT store_id, CAST(transaction_happened_at AS DATE) AS day,
         COUNT(DISTINCT transaction_id) AS accepted_transactions,
         {_money("SUM(transaction_amount)")} AS accepted_amount
  FROM fact_allocated WHERE {_ACC} GROUP BY store_id, CAST(transaction_happened_at AS DATE))
"""

STORE_DAILY_ACCEPTED_SQL = _from_model(f", {_DAILY} SELECT * FROM daily")

STORE_ROLLING_7DAY_AMOUNT_SQL = _from_model(f""", {_DAILY}
SELECT d.store_id, d.day, CAST(SUM(p.accepted_amount) AS DECIMAL(38,2)) AS rolling_7d_amount,
       CAST(SUM(p.accepted_transactions) AS BIGINT) AS rolling_7d_transactions
FROM daily d JOIN daily p ON p.store_id = d.store_id AND p.day BETWEEN d.day - 6 AND d.day
GROUP BY d.store_id, d.day
""")

COUNTRY_MONTHLY_VOLUME_SQL = _from_model(f"""
SELECT store_country, CAST(date_trunc('month', transaction_happened_at) AS DATE) AS month,
       COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT CASE WHEN {_ACC} THEN transaction_id END) AS accepted_transactions,
       COALESCE({_money(f"SUM(CASE WHEN {_ACC} THEN transaction_amount END)")}, {_MONEY0})
         AS accepted_amount
FROM fact_allocated GROUP BY 1, 2
""")

ACCEPTANCE_RATE_BY_DEVICE_TYPE_SQL = _from_model(f"""
SELECT device_type, COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT CASE WHEN {_ACC} THEN transaction_id END) AS accepted,
       COUNT(DISTINCT CASE WHEN {_ACC} THEN transaction_id END)
         / CAST(COUNT(DISTINCT transaction_id) AS DOUBLE) AS acceptance_rate
FROM fact_allocated GROUP BY device_type
""")

CARD_REUSE_ACROSS_STORES_SQL = _from_model(f"""
SELECT transaction_card_number AS card_number, COUNT(DISTINCT store_id) AS stores,
       COUNT(DISTINCT transaction_id) AS transactions,
       COUNT(DISTINCT CASE WHEN transaction_last_status = 'refused' THEN transaction_id END)
         AS refused
FROM fact_allocated WHERE transaction_card_number <> {_UNKNOWN_CARD}
GROUP BY transaction_card_number HAVING COUNT(DISTINCT store_id) >= 3
""")

CUSTOMER_STORE_ROLLUP_SQL = _from_model(f"""
SELECT c.id AS customer_id,
       (SELECT COUNT(DISTINCT b.store_id) FROM bridge_store_customers b
        WHERE b.customer_id = c.id) AS stores,
       (SELECT COUNT(DISTINCT d.device_id) FROM bridge_store_customers b
        JOIN bridge_store_devices d ON d.store_id = b.store_id WHERE b.customer_id = c.id) AS devices,
       (SELECT COUNT(DISTINCT f.transaction_id) FROM fact_allocated f
        WHERE f.customer_id = c.id AND f.{_ACC}) AS accepted_transactions,
       COALESCE((SELECT {_money("SUM(f.transaction_amount)")} FROM fact_allocated f
                 WHERE f.customer_id = c.id AND f.{_ACC}), {_MONEY0}) AS accepted_amount
FROM (SELECT DISTINCT id FROM dim_customers) c
""")

STORE_ACTIVATION_LAG_SQL = _from_model(f"""
, firsts AS (SELECT store_id, MIN(CASE WHEN {_ACC} THEN transaction_happened_at END) AS first_at
             FROM fact_allocated GROUP BY store_id)
SELECT s.store_id, s.store_created_at, f.first_at AS first_accepted_at,
       {_seconds("s.store_created_at", "f.first_at")} AS lag_seconds
FROM (SELECT DISTINCT store_id, store_created_at FROM fact_allocated) s
JOIN firsts f ON f.store_id = s.store_id
""")

DORMANT_STORES_SQL = _from_model(f"""
, recent AS (SELECT DISTINCT store_id FROM fact_allocated
             WHERE {_ACC} AND transaction_happened_at >
               (SELECT MAX(transaction_happened_at) FROM fact_allocated) - INTERVAL 30 DAY)
SELECT s.id AS store_id,
       (SELECT MAX(transaction_happened_at) FROM fact_allocated f
        WHERE f.store_id = s.id AND f.{_ACC}) AS last_accepted_at
FROM (SELECT DISTINCT id FROM dim_stores) s
WHERE s.id NOT IN (SELECT store_id FROM recent)
""")

DEVICE_UTILIZATION_SQL = _from_model("""
, used AS (
  SELECT b.device_id, COUNT(DISTINCT b.transaction_id) AS transactions,
         COUNT(DISTINCT CASE WHEN t.status = 'accepted' THEN b.transaction_id END) AS accepted,
         COUNT(DISTINCT CAST(t.happened_at AS DATE)) AS active_days,
         MIN(t.happened_at) AS first_at, MAX(t.happened_at) AS last_at
  FROM bridge_device_transactions b JOIN dim_transactions t ON t.id = b.transaction_id
  GROUP BY b.device_id)
SELECT d.id AS device_id, COALESCE(u.transactions, 0) AS transactions,
       COALESCE(u.accepted, 0) AS accepted, COALESCE(u.active_days, 0) AS active_days,
       u.first_at, u.last_at
FROM (SELECT DISTINCT id FROM dim_devices) d LEFT JOIN used u ON u.device_id = d.id
""")

STORE_RANK_IN_COUNTRY_SQL = _from_model("""
SELECT store_id, store_country, total_accepted_transactions_amount,
       RANK() OVER (PARTITION BY store_country ORDER BY total_accepted_transactions_amount DESC)
         AS rank,
       COUNT(*) OVER (PARTITION BY store_country) AS stores_in_country
FROM store_performance_allocated WHERE total_accepted_transactions_amount IS NOT NULL
""")

MULTI_PRODUCT_SHARE_SQL = _from_model(f"""
, products AS (SELECT transaction_id, COUNT(DISTINCT product_id) AS n FROM fact_allocated
               GROUP BY transaction_id),
acc AS (SELECT DISTINCT store_typology, transaction_id FROM fact_allocated WHERE {_ACC})
SELECT a.store_typology, COUNT(*) AS accepted_transactions,
       COUNT(*) FILTER (WHERE p.n >= 2) AS multi_product,
       COUNT(*) FILTER (WHERE p.n >= 2) / CAST(COUNT(*) AS DOUBLE) AS share
FROM acc a JOIN products p USING (transaction_id) GROUP BY a.store_typology
""")

PRODUCT_PAIRS_SQL = _from_model(f"""
, b AS (SELECT DISTINCT transaction_id, product_name FROM fact_allocated WHERE {_ACC})
SELECT x.product_name AS name_a, y.product_name AS name_b, COUNT(*) AS transactions
FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_name < y.product_name
GROUP BY 1, 2
""")

HOURLY_WEEKDAY_VOLUME_SQL = _from_model("""
SELECT CAST(isodow(happened_at) AS INTEGER) AS weekday, CAST(hour(happened_at) AS INTEGER) AS hour,
       COUNT(DISTINCT id) AS transactions,
       COUNT(DISTINCT CASE WHEN status = 'accepted' THEN id END) AS accepted
FROM dim_transactions GROUP BY 1, 2
""")

CATEGORY_MIX_BY_COUNTRY_SQL = _from_model(f"""
, mix AS (SELECT store_country, transaction_category_name AS category,
                 SUM(transaction_amount) AS amount
          FROM fact_allocated WHERE {_ACC} GROUP BY 1, 2)
SELECT store_country, category, amount,
       CAST(amount AS DOUBLE) / NULLIF(CAST(SUM(amount) OVER (PARTITION BY store_country) AS DOUBLE), 0)
         AS share
FROM mix
""")

AMOUNT_SENTINEL_IMPACT_SQL = _from_model(f"""
SELECT store_id,
       COUNT(DISTINCT CASE WHEN source_amount = -9999 THEN transaction_id END)
         AS sentinel_transactions,
       SUM(transaction_amount) AS total_with,
       SUM(CASE WHEN source_amount <> -9999 THEN transaction_amount END) AS total_without
FROM fact_allocated_src WHERE {_ACC} GROUP BY store_id
HAVING COUNT(DISTINCT CASE WHEN source_amount = -9999 THEN transaction_id END) > 0
""")

NEW_VS_RETURNING_CARDS_SQL = _from_model(f"""
, acc AS (SELECT store_id, transaction_card_number AS card,
                 CAST(date_trunc('month', transaction_happened_at) AS DATE) AS month
          FROM fact_allocated WHERE {_ACC}),
cards AS (SELECT DISTINCT * FROM acc WHERE card <> {_UNKNOWN_CARD}),
firsts AS (SELECT store_id, card, MIN(month) AS first_month FROM cards GROUP BY 1, 2),
counts AS (SELECT c.store_id, c.month,
                  COUNT(*) FILTER (WHERE c.month = f.first_month) AS new_cards,
                  COUNT(*) FILTER (WHERE c.month > f.first_month) AS returning_cards
           FROM cards c JOIN firsts f USING (store_id, card) GROUP BY 1, 2)
SELECT m.store_id, m.month, COALESCE(c.new_cards, 0) AS new_cards,
       COALESCE(c.returning_cards, 0) AS returning_cards
FROM (SELECT DISTINCT store_id, month FROM acc) m LEFT JOIN counts c USING (store_id, month)
""")

STORE_COHORT_RETENTION_SQL = _from_model(f"""
, active AS (SELECT DISTINCT store_id,
                    CAST(date_trunc('month', transaction_happened_at) AS DATE) AS active_month
             FROM fact_allocated WHERE {_ACC}),
cohort AS (SELECT store_id, MIN(active_month) AS cohort_month FROM active GROUP BY store_id)
SELECT c.cohort_month, a.active_month,
       (SELECT COUNT(*) FROM cohort c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size,
       COUNT(*) AS active_stores
FROM active a JOIN cohort c USING (store_id) GROUP BY 1, 2
""")

APPROX_TOP_PRODUCTS_SQL = _from_model(f"""
, counts AS (SELECT product_name, COUNT(*) AS rows FROM fact_allocated WHERE {_ACC}
             GROUP BY product_name)
SELECT product_name, rows FROM counts
WHERE rows >= 0.01 * (SELECT SUM(rows) FROM counts)
""")


# Data quality -------------------------------------------------------------------------

RAW_ROW_QUARANTINE_SQL = """
SELECT 'store' AS source,
       concat_ws(',', CASE WHEN id IS NULL THEN 'id' END,
                 CASE WHEN created_at IS NULL THEN 'created_at' END,
                 CASE WHEN customer_id IS NULL THEN 'customer_id' END) AS missing,
       COUNT(*) AS rows
FROM pay_stores WHERE id IS NULL OR created_at IS NULL OR customer_id IS NULL GROUP BY 1, 2
UNION ALL
SELECT 'device', concat_ws(',', CASE WHEN id IS NULL THEN 'id' END,
                           CASE WHEN store_id IS NULL THEN 'store_id' END), COUNT(*)
FROM pay_devices WHERE id IS NULL OR store_id IS NULL GROUP BY 1, 2
UNION ALL
SELECT 'transaction', concat_ws(',', CASE WHEN id IS NULL THEN 'id' END,
                                CASE WHEN device_id IS NULL THEN 'device_id' END,
                                CASE WHEN created_at IS NULL THEN 'created_at' END), COUNT(*)
FROM pay_transactions WHERE id IS NULL OR device_id IS NULL OR created_at IS NULL GROUP BY 1, 2
"""

REFERENTIAL_ORPHANS_SQL = _from_model("""
SELECT 'transaction_device' AS kind, id AS child_id, device_id AS parent_id, COUNT(*) AS rows
FROM stg_transactions WHERE device_id NOT IN (SELECT id FROM stg_devices) GROUP BY 2, 3
UNION ALL
SELECT 'device_store', id, store_id, COUNT(*) FROM stg_devices
WHERE store_id NOT IN (SELECT id FROM stg_stores) GROUP BY 2, 3
""")

CHECK_NOT_NULL_DECLARED_SQL = _from_model("""
SELECT 'stage_devices' AS table_name, 'id' AS column_name,
       COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM stg_devices
UNION ALL SELECT 'stage_devices', 'type', COUNT(*) FILTER (WHERE type IS NULL) FROM stg_devices
UNION ALL SELECT 'stage_devices', 'store_id', COUNT(*) FILTER (WHERE store_id IS NULL) FROM stg_devices
UNION ALL SELECT 'dim_stores', 'id', COUNT(*) FILTER (WHERE id IS NULL) FROM dim_stores
UNION ALL SELECT 'dim_transactions', 'id', COUNT(*) FILTER (WHERE id IS NULL) FROM dim_transactions
UNION ALL SELECT 'dim_customers', 'id', COUNT(*) FILTER (WHERE id IS NULL) FROM dim_customers
UNION ALL SELECT 'dim_devices', 'id', COUNT(*) FILTER (WHERE id IS NULL) FROM dim_devices
UNION ALL SELECT 'dim_products', 'id', COUNT(*) FILTER (WHERE id IS NULL) FROM dim_products
UNION ALL SELECT 'fact_as_written', 'store_id', COUNT(*) FILTER (WHERE store_id IS NULL) FROM fact_as_written
UNION ALL SELECT 'fact_as_written', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM fact_as_written
UNION ALL SELECT 'fact_as_written', 'transaction_id', COUNT(*) FILTER (WHERE transaction_id IS NULL) FROM fact_as_written
UNION ALL SELECT 'fact_as_written', 'device_id', COUNT(*) FILTER (WHERE device_id IS NULL) FROM fact_as_written
UNION ALL SELECT 'fact_as_written', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM fact_as_written
UNION ALL SELECT 'store_performance', 'store_id', COUNT(*) FILTER (WHERE store_id IS NULL) FROM store_performance
UNION ALL SELECT 'device_performance', 'device_type', COUNT(*) FILTER (WHERE device_type IS NULL) FROM device_performance
""")


def _repeats(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST({column} AS VARCHAR) AS value, COUNT(*) AS rows FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING COUNT(*) > 1")


CHECK_UNIQUE_DECLARED_SQL = _from_model(" UNION ALL ".join(_repeats(t, c) for t, c in [
    ("dim_stores", "id"), ("dim_transactions", "id"), ("dim_customers", "id"),
    ("dim_devices", "id"), ("dim_products", "id"), ("fact_as_written", "store_id"),
    ("fact_as_written", "customer_id"), ("fact_as_written", "transaction_id"),
    ("fact_as_written", "device_id"), ("fact_as_written", "product_id"),
    ("store_performance", "store_id"), ("device_performance", "device_type")]))

CHECK_FACT_GRAIN_SQL = _from_model("""
SELECT 'as_written' AS fact, transaction_id, store_id, customer_id, device_id, product_id,
       COUNT(*) AS rows FROM fact_as_written GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'allocated', transaction_id, store_id, customer_id, device_id, product_id, COUNT(*)
FROM fact_allocated GROUP BY ALL HAVING COUNT(*) > 1
""")

PRODUCT_KEY_COLLISIONS_SQL = _from_model("""
SELECT product_id, COUNT(*) AS sources FROM (
  SELECT DISTINCT product_id, store_id_of_device, product_sku, product_name FROM kept_pairs)
GROUP BY product_id HAVING COUNT(*) > 1
""")


def _differs(c: str) -> str:
    return (f"CASE WHEN COUNT(DISTINCT {c}) + (COUNT(*) > COUNT({c}))::INTEGER > 1 "
            f"THEN '{c}' END")


CONFLICTING_TRANSACTION_VERSIONS_SQL = _from_model(f"""
SELECT id, COUNT(*) AS versions,
       concat_ws(',', {", ".join(_differs(c) for c in ["category_name", "amount", "status",
                                                      "card_number", "cvv", "created_at",
                                                      "happened_at"])}) AS differing
FROM dim_transactions GROUP BY id HAVING COUNT(*) > 1
""")

DUPLICATE_EXPORT_ROWS_SQL = """
SELECT id, device_id, product_name, product_sku, category_name, amount, status, card_number, cvv,
       created_at, happened_at, COUNT(*) AS copies
FROM pay_transactions GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_ARRIVING_TRANSACTIONS_SQL = _from_model(f"""
SELECT CAST(created_at AS DATE) AS export_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {_seconds("happened_at", "created_at")} > 86400) AS late_rows,
       COUNT(*) FILTER (WHERE CAST(happened_at AS DATE) < {CUTOFF}
                          AND CAST(created_at AS DATE) >= {CUTOFF}) AS behind_cutoff_rows,
       MAX({_seconds("happened_at", "created_at")}) AS max_lag_seconds
FROM stg_transactions GROUP BY 1
""")


def _long_text(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS values, "
        f"CAST(MAX(length({c})) AS BIGINT) AS longest FROM {table} WHERE length({c}) > 200 "
        f"HAVING COUNT(*) > 0" for c in columns)


CHECK_TEXT_LENGTHS_SQL = " UNION ALL ".join([
    _long_text("pay_stores", ["name", "address", "city", "country", "typology"]),
    _long_text("pay_transactions", ["product_name", "product_sku", "category_name", "status",
                                    "card_number"])])

_REEXPORT_DIM = f"""
SELECT DISTINCT id, category_name, amount, status, CAST(card_number AS BIGINT) AS card_number,
       cvv, created_at, happened_at, TIMESTAMP '2023-02-16 00:00:00' AS loaded_at
FROM ({_stage_transactions("txn_reexport")}) WHERE CAST(happened_at AS DATE) >= {CUTOFF}
"""

INCREMENTAL_DAILY_BUILD_SQL = _from_model(f"""
, batch AS ({_REEXPORT_DIM})
SELECT * FROM dim_transactions WHERE id IS NULL OR id NOT IN (SELECT id FROM batch WHERE id IS NOT NULL)
UNION ALL SELECT * FROM batch
""")

LOST_TRANSACTIONS_SQL = _from_model(f"""
, recent AS (SELECT id, device_id FROM stg_transactions WHERE CAST(happened_at AS DATE) >= {CUTOFF})
, placed AS (SELECT r.id, d.store_id FROM recent r JOIN stg_devices d ON d.id = r.device_id)
SELECT id,
       CASE WHEN id NOT IN (SELECT id FROM stg_transactions) THEN 'incomplete'
            WHEN id NOT IN (SELECT id FROM recent) THEN 'before_cutoff'
            WHEN id NOT IN (SELECT id FROM placed) THEN 'unknown_device'
            WHEN id NOT IN (SELECT p.id FROM placed p JOIN stg_stores s ON s.id = p.store_id)
            THEN 'unknown_store'
            WHEN id NOT IN (SELECT p.id FROM placed p JOIN stg_stores s ON s.id = p.store_id
                            WHERE CAST(s.created_at AS DATE) >= {CUTOFF})
            THEN 'store_before_cutoff' END AS reason,
       COALESCE(BOOL_OR(status = 'accepted'), FALSE) AS accepted
FROM pay_transactions
WHERE id IS NOT NULL AND id NOT IN (SELECT transaction_id FROM fact_allocated)
GROUP BY id
""")


def _reported(dimension: str) -> str:
    """Accepted transactions and money per store and month in a transaction dimension."""
    return f"""
SELECT store_id, month, COUNT(DISTINCT id) AS transactions,
       COALESCE(SUM(amount) FILTER (WHERE amount <> -9999), 0) AS amount
FROM (SELECT DISTINCT o.store_id, CAST(date_trunc('month', t.happened_at) AS DATE) AS month, t.id, t.amount
      FROM {dimension} t JOIN owners o ON o.id = t.id WHERE t.status = 'accepted')
GROUP BY store_id, month"""


RESTATED_STORE_REVENUE_SQL = _from_model(f"""
, batch AS ({_REEXPORT_DIM})
, later AS ({_stage_transactions("txn_reexport")})
, merged AS (
    SELECT * FROM dim_transactions WHERE id NOT IN (SELECT id FROM batch)
    UNION ALL SELECT * FROM batch WHERE id IN (SELECT id FROM dim_transactions))
, owners AS (
    SELECT DISTINCT t.id, d.store_id
    FROM (SELECT id, device_id, happened_at FROM stg_transactions
          UNION ALL SELECT id, device_id, happened_at FROM later) t
    JOIN bridge_store_devices d ON d.device_id = t.device_id
    WHERE CAST(t.happened_at AS DATE) >= {CUTOFF})
, old AS ({_reported("dim_transactions")})
, new AS ({_reported("merged")})
SELECT store_id, month,
       COALESCE(old.transactions, 0) AS transactions_before, COALESCE(new.transactions, 0) AS transactions_after,
       COALESCE(old.amount, 0) AS amount_before, COALESCE(new.amount, 0) AS amount_after
FROM old FULL JOIN new USING (store_id, month)
WHERE COALESCE(old.transactions, 0) <> COALESCE(new.transactions, 0)
   OR COALESCE(old.amount, 0) <> COALESCE(new.amount, 0)
""")
