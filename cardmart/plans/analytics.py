"""Questions answered from the allocated fact and the dimensions.

All are grouped aggregations with partial (map-side) aggregation, so a busy
store, device or card is pre-reduced on every executor before the shuffle.
Accepted always means the exact status 'accepted'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.operators.rank import competition_rank
from cardmart.functions import (is_accepted, is_status, month_start, round_half_up,
                                seconds_between, unknown_pseudonym)

TIME = "transaction_happened_at"
TXN = "transaction_id"
AMOUNT = "transaction_amount"


def _acc(c: str):
    return F.when(is_accepted(), F.col(c))


def _money(c) -> F.Column:
    return round_half_up(c, 2, "decimal(38,2)")


def store_daily_accepted(fact: DataFrame) -> DataFrame:
    """Per store and calendar day with sales: distinct accepted transactions
    and their money, rounded to cents."""
    return (fact.where(is_accepted())
            .groupBy("store_id", F.to_date(TIME).alias("day"))
            .agg(F.count_distinct(TXN).alias("accepted_transactions"),
                 _money(F.sum(AMOUNT)).alias("accepted_amount")))


def store_rolling_7day_amount(daily: DataFrame) -> DataFrame:
    """Per store and active day, the sums over that day and the six calendar
    days before it.  The window runs over the daily table, at most one row
    per store and day, so a partition is bounded by the number of days."""
    day_no = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("store_id").orderBy(day_no.alias("day_no")).rangeBetween(-6, 0))
    return daily.select(
        "store_id", "day",
        F.sum("accepted_amount").over(w).cast("decimal(38,2)").alias("rolling_7d_amount"),
        F.sum("accepted_transactions").over(w).cast("long").alias("rolling_7d_transactions"))


def country_monthly_volume(fact: DataFrame) -> DataFrame:
    """Per store country and month: transactions, accepted transactions and
    accepted money (0 when none)."""
    return (fact.groupBy("store_country", month_start(TIME).alias("month"))
            .agg(F.count_distinct(TXN).alias("transactions"),
                 F.count_distinct(_acc(TXN)).alias("accepted_transactions"),
                 F.coalesce(_money(F.sum(_acc(AMOUNT))), F.lit(0).cast("decimal(38,2)"))
                 .alias("accepted_amount")))


def acceptance_rate_by_device_type(fact: DataFrame) -> DataFrame:
    """Share of distinct transactions with an accepted row, per device type."""
    counts = fact.groupBy("device_type").agg(
        F.count_distinct(TXN).alias("transactions"),
        F.count_distinct(_acc(TXN)).alias("accepted"))
    return counts.withColumn("acceptance_rate",
                             F.col("accepted").cast("double") / F.col("transactions"))


def card_reuse_across_stores(fact: DataFrame, k: int = 3, salt: str = "") -> DataFrame:
    """Cards (pseudonyms) seen at k or more stores, with transaction and
    refusal counts; the pseudonym of a missing card is left out."""
    card = F.col("transaction_card_number")
    return (fact.where(card != unknown_pseudonym(salt))
            .groupBy(card.alias("card_number"))
            .agg(F.count_distinct("store_id").alias("stores"),
                 F.count_distinct(TXN).alias("transactions"),
                 F.count_distinct(F.when(is_status("transaction_last_status", "refused"),
                                         F.col(TXN))).alias("refused"))
            .where(F.col("stores") >= k))


def customer_store_rollup(dim_customers: DataFrame, bridge_store_customers: DataFrame,
                          bridge_store_devices: DataFrame, fact: DataFrame) -> DataFrame:
    """Per merchant: stores, their devices, accepted transactions and money."""
    customers = dim_customers.select(F.col("id").alias("customer_id")).distinct()
    stores = bridge_store_customers.select("customer_id", "store_id").distinct()
    store_counts = stores.groupBy("customer_id").agg(F.count_distinct("store_id").alias("stores"))
    device_counts = (stores.join(bridge_store_devices, "store_id")
                     .groupBy("customer_id").agg(F.count_distinct("device_id").alias("devices")))
    sales = (fact.where(is_accepted()).groupBy("customer_id")
             .agg(F.count_distinct(TXN).alias("accepted_transactions"),
                  _money(F.sum(AMOUNT)).alias("accepted_amount")))
    zero = F.lit(0).cast("long")
    return (customers.join(store_counts, "customer_id", "left")
            .join(device_counts, "customer_id", "left")
            .join(sales, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("stores", zero).alias("stores"),
                    F.coalesce("devices", zero).alias("devices"),
                    F.coalesce("accepted_transactions", zero).alias("accepted_transactions"),
                    F.coalesce("accepted_amount", F.lit(0).cast("decimal(38,2)"))
                    .alias("accepted_amount")))


def store_activation_lag(fact: DataFrame) -> DataFrame:
    """Per (store, registration time): first accepted sale and the seconds
    from registration to it (negative when the sale came first)."""
    first = fact.groupBy("store_id").agg(F.min(_acc(TIME)).alias("first_accepted_at"))
    return (fact.select("store_id", "store_created_at").distinct()
            .join(first, "store_id", "left")
            .select("store_id", "store_created_at", "first_accepted_at",
                    seconds_between("store_created_at", "first_accepted_at").alias("lag_seconds")))


def dormant_stores(dim_stores: DataFrame, fact: DataFrame, days: int = 30) -> DataFrame:
    """Stores with no accepted sale in the last ``days`` days of the data
    (counted back from the latest transaction time in the fact)."""
    latest = fact.agg(F.max(TIME).alias("data_end"))
    recent = (fact.where(is_accepted()).select("store_id", TIME)
              .crossJoin(F.broadcast(latest))
              .where(F.col(TIME) > F.col("data_end") - F.expr(f"INTERVAL {int(days)} DAYS"))
              .select("store_id").distinct())
    last = fact.where(is_accepted()).groupBy("store_id").agg(F.max(TIME).alias("last_accepted_at"))
    return (dim_stores.select(F.col("id").alias("store_id")).distinct()
            .join(recent, "store_id", "left_anti")
            .join(last, "store_id", "left"))


def device_utilization(dim_devices: DataFrame, bridge_device_transactions: DataFrame,
                       dim_transactions: DataFrame) -> DataFrame:
    """Per device: transactions, accepted ones, active days and first/last
    sale since the cutoff; idle devices get zeros and NULL times."""
    txns = dim_transactions.select(F.col("id").alias(TXN), "status", "happened_at")
    used = (bridge_device_transactions.join(txns, TXN)
            .groupBy("device_id")
            .agg(F.count_distinct(TXN).alias("transactions"),
                 F.count_distinct(F.when(is_status("status", "accepted"), F.col(TXN)))
                 .alias("accepted"),
                 F.count_distinct(F.to_date("happened_at")).alias("active_days"),
                 F.min("happened_at").alias("first_at"),
                 F.max("happened_at").alias("last_at")))
    zero = F.lit(0).cast("long")
    return (dim_devices.select(F.col("id").alias("device_id")).distinct()
            .join(used, "device_id", "left")
            .select("device_id",
                    *[F.coalesce(c, zero).alias(c) for c in ("transactions", "accepted",
                                                             "active_days")],
                    "first_at", "last_at"))


def store_rank_in_country(store_mart: DataFrame) -> DataFrame:
    """Competition rank of each store's accepted money within its country
    (ties share a rank and leave gaps), with the number of ranked stores.
    Ranked by ranges of amounts, so a country with very many stores is not
    sorted in one task."""
    ranked = store_mart.where(F.col("total_accepted_transactions_amount").isNotNull())
    return competition_rank(ranked.select("store_id", "store_country",
                                          "total_accepted_transactions_amount"),
                            "store_country", "total_accepted_transactions_amount",
                            size_col="stores_in_country") \
        .select("store_id", "store_country", "total_accepted_transactions_amount", "rank",
                "stores_in_country")


def multi_product_share(fact: DataFrame) -> DataFrame:
    """Per store typology: accepted transactions and the share of them that
    cover two or more products."""
    products = fact.groupBy(TXN).agg(F.count_distinct("product_id").alias("products"))
    accepted = fact.where(is_accepted()).select("store_typology", TXN).distinct()
    return (accepted.join(products, TXN)
            .groupBy("store_typology")
            .agg(F.count("*").alias("accepted_transactions"),
                 F.count(F.when(F.col("products") >= 2, 1)).alias("multi_product"))
            .withColumn("share", F.col("multi_product").cast("double")
                        / F.col("accepted_transactions")))


def baskets(fact: DataFrame) -> DataFrame:
    """Distinct (transaction_id, product_name) of accepted transactions."""
    return fact.where(is_accepted()).select(TXN, "product_name").distinct()


def product_pairs(fact: DataFrame) -> DataFrame:
    """Unordered pairs of product names bought together, with the number of
    accepted transactions holding both.

    Transactions with the same set of products yield the same pairs, so the
    pairs are formed once per distinct set and weighted by how many
    transactions hold it.  A set is recognised by an order-free signature
    (two XOR-combined 64-bit hashes of its names and its size), built by
    aggregation rather than by collecting names.  The signature is checked
    exactly: if the names seen under one signature outnumber its size, two
    different sets collided, and those transactions form their pairs one by
    one."""
    b = baskets(fact)
    sigs = b.groupBy(TXN).agg(
        F.bit_xor(F.xxhash64("product_name")).alias("_s1"),
        F.bit_xor(F.xxhash64(F.lit("set"), "product_name")).alias("_s2"),
        F.count("*").alias("_k"))
    return pairs_by_set(b, sigs)


def pairs_by_set(b: DataFrame, sigs: DataFrame) -> DataFrame:
    """Pair counts of baskets ``b`` (distinct transaction_id, product_name)
    given each transaction's set signature ``sigs`` (transaction_id, _s1,
    _s2, _k = set size); exact whatever the signatures are."""
    sig_cols = ["_s1", "_s2", "_k"]
    tagged = b.join(sigs, TXN)
    # per signature and name: how many of its transactions hold the name
    members = tagged.groupBy(*sig_cols, "product_name").agg(F.count("*").alias("_w"))
    # a signature is clean when its names number its size: then every one of
    # its transactions holds all of them, and each name's count is the weight
    checked = (members.groupBy(*sig_cols)
               .agg(F.count("*").alias("_names"), F.max("_w").alias("_w"))
               .withColumn("_clean", F.col("_names") == F.col("_k")))

    clean = members.drop("_w").join(checked.where("_clean").select(*sig_cols, "_w"), sig_cols)
    per_set = (clean.select(*sig_cols, "_w", F.col("product_name").alias("name_a"))
               .join(clean.select(*sig_cols, F.col("product_name").alias("name_b")), sig_cols)
               .where(F.col("name_a") < F.col("name_b"))
               .select("name_a", "name_b", "_w"))

    collided = (tagged
                .join(checked.where(~F.col("_clean")).select(*sig_cols), sig_cols)
                .select(TXN, "product_name"))
    per_txn = (collided.select(TXN, F.col("product_name").alias("name_a"))
               .join(collided.select(TXN, F.col("product_name").alias("name_b")), TXN)
               .where(F.col("name_a") < F.col("name_b"))
               .select("name_a", "name_b", F.lit(1).cast("long").alias("_w")))

    return (per_set.unionByName(per_txn)
            .groupBy("name_a", "name_b").agg(F.sum("_w").alias("transactions")))


def hourly_weekday_volume(dim_transactions: DataFrame) -> DataFrame:
    """Transactions and accepted transactions by weekday (1 = Monday) and hour."""
    return (dim_transactions
            .groupBy((F.weekday("happened_at") + 1).cast("int").alias("weekday"),
                     F.hour("happened_at").cast("int").alias("hour"))
            .agg(F.count_distinct("id").alias("transactions"),
                 F.count_distinct(F.when(is_status("status", "accepted"), F.col("id")))
                 .alias("accepted")))


def category_mix_by_country(fact: DataFrame) -> DataFrame:
    """Accepted money per (country, category) and its share of the country."""
    mix = (fact.where(is_accepted())
           .groupBy("store_country", F.col("transaction_category_name").alias("category"))
           .agg(F.sum(AMOUNT).alias("amount")))
    totals = mix.groupBy("store_country").agg(F.sum("amount").alias("country_amount"))
    share = F.when(F.col("country_amount") != 0,
                   F.col("amount").cast("double") / F.col("country_amount").cast("double"))
    return mix.join(totals, "store_country").select(
        "store_country", "category", "amount", share.alias("share"))


def amount_sentinel_impact(fact_with_source: DataFrame, sentinel: int = -9999) -> DataFrame:
    """Per store with accepted sales of missing amount (filled with the
    sentinel): how many, and the accepted total with and without them."""
    is_sentinel = F.col("source_amount") == F.lit(sentinel)
    return (fact_with_source.where(is_accepted())
            .groupBy("store_id")
            .agg(F.count_distinct(F.when(is_sentinel, F.col(TXN))).alias("sentinel_transactions"),
                 F.sum(AMOUNT).alias("total_with"),
                 F.sum(F.when(~is_sentinel, F.col(AMOUNT))).alias("total_without"))
            .where(F.col("sentinel_transactions") > 0))


def new_vs_returning_cards(fact: DataFrame, salt: str = "") -> DataFrame:
    """Per store and month with sales: cards seen there for the first time
    and cards that came back from an earlier month."""
    accepted = fact.where(is_accepted()).select(
        "store_id", F.col("transaction_card_number").alias("card"),
        month_start(TIME).alias("month"))
    months = accepted.select("store_id", "month").distinct()
    cards = accepted.where(F.col("card") != unknown_pseudonym(salt)).distinct()
    first = cards.groupBy("store_id", "card").agg(F.min("month").alias("first_month"))
    counts = (cards.join(first, ["store_id", "card"])
              .groupBy("store_id", "month")
              .agg(F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new_cards"),
                   F.count(F.when(F.col("month") > F.col("first_month"), 1))
                   .alias("returning_cards")))
    zero = F.lit(0).cast("long")
    return (months.join(counts, ["store_id", "month"], "left")
            .select("store_id", "month",
                    F.coalesce("new_cards", zero).alias("new_cards"),
                    F.coalesce("returning_cards", zero).alias("returning_cards")))


def store_cohort_retention(fact: DataFrame) -> DataFrame:
    """Stores grouped by the month of their first sale, counted active in
    that and each later month."""
    active = fact.where(is_accepted()).select("store_id", month_start(TIME).alias("active_month")) \
        .distinct()
    cohort = active.groupBy("store_id").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (active.join(cohort, "store_id")
            .groupBy("cohort_month", "active_month").agg(F.count("*").alias("active_stores"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "active_month", "cohort_size", "active_stores"))


def approx_top_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product names on at least ``min_share`` of accepted rows.

    One scan with map-side counting; the counts are exact, which meets any
    error allowance.  The total is summed from the per-name counts, so the
    fact is not read twice.
    """
    counts = fact.where(is_accepted()).groupBy("product_name").agg(F.count("*").alias("rows"))
    total = counts.agg(F.sum("rows").alias("n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("rows") >= F.lit(min_share) * F.col("n"))
            .select("product_name", "rows"))


def approx_distinct_cards_per_store(fact: DataFrame, lg_config_k: int = 14,
                                    salt: str = "") -> DataFrame:
    """Estimated distinct cards per store from mergeable HLL sketches.

    Small sets are counted exactly by the sketch's list mode; larger ones
    carry a relative error near 0.8% at ``lg_config_k=14``.  Sketches can be
    stored per day and merged for longer periods.
    """
    card = F.when(F.col("transaction_card_number") != unknown_pseudonym(salt),
                  F.col("transaction_card_number"))
    return (fact.groupBy("store_id")
            .agg(F.hll_sketch_agg(card, lg_config_k).alias("sketch"))
            .select("store_id", F.hll_sketch_estimate("sketch").cast("long").alias("cards")))


def approx_amount_quantiles(fact: DataFrame, transactions: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of accepted ticket size per country.

    A ticket is each distinct amount that the transaction dimension holds for an
    accepted transaction, counted once per country; ``percentile_approx`` keeps the rank error within 1/accuracy.
    """
    amounts = transactions.select(F.col("id").alias(TXN), F.col("amount").alias("source_amount")).distinct()
    tickets = (fact.where(is_accepted()).select("store_country", TXN).distinct()
               .join(amounts, TXN))
    q = F.percentile_approx("source_amount", [0.5, 0.9, 0.99], accuracy)
    return (tickets.groupBy("store_country").agg(q.alias("q"))
            .select("store_country",
                    *[F.col("q")[i].cast("decimal(38,0)").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))
