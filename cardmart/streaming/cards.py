"""Cards used unusually often within a few hours, while transactions stream in.

All uses of a card are kept, so a use that arrives late gets its own count and raises those of
later ones.  Uses and counts are tables of a ``Ledger``: a micro-batch adds its uses and counts again
only those of the cards it brings, both tables change together, and a batch repeated after a restart
is left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmart.functions import on_or_after, unknown_pseudonym
from cardmart.plans import staging
from cardmart.sources.ledger import Ledger

#: Uses within so many hours that make a burst.
USES, HOURS = 3, 6


def card_uses(transactions: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """(card_number, transaction_id, happened_at): each card's transactions, at their earliest time.
    Transactions without a card number are no uses."""
    return (staging.clean_transactions(transactions).where(on_or_after("happened_at", cutoff))
            .where(F.col("card_number") != unknown_pseudonym())
            .groupBy("card_number", F.col("id").alias("transaction_id")).agg(F.min("happened_at").alias("happened_at")))


def bursts(uses: DataFrame, least: int = USES, hours: int = HOURS) -> DataFrame:
    """The uses that are at least the ``least``-th of their card within ``hours``, both ends included,
    with their number ``uses``."""
    counted = F.expr(f"count(*) OVER (PARTITION BY card_number ORDER BY happened_at "
                     f"RANGE BETWEEN INTERVAL '{hours}' HOUR PRECEDING AND CURRENT ROW)")
    return uses.withColumn("uses", counted).where(F.col("uses") >= least)


def card_bursts(rows: DataFrame, ledger: Ledger, cutoff: dt.date | None, checkpoint: str) -> StreamingQuery:
    """Keep the ledger's tables ``uses`` and ``bursts`` current with the stream."""
    def update(batch: DataFrame, batch_id: int) -> None:
        run = ledger.begin(f"{batch_id:012d}")
        if run is None:
            return
        run.add("uses", card_uses(batch, cutoff), ["card_number"])
        uses, cards = run.added("uses"), run.added("uses").select("card_number").distinct()
        if ledger.has("uses"):  # a use may come in several batches, and counts once, at its earliest time
            uses = (run.rows("uses").join(cards, "card_number", "left_semi").groupBy("card_number", "transaction_id")
                    .agg(F.min("happened_at").alias("happened_at")))
        run.replace("bursts", bursts(uses), ["card_number"], gone=cards)
        run.commit()

    return rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).start()
