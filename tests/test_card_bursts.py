"""Card bursts for transactions that arrive in any order, with invented cards."""

import datetime as dt
import random
from collections import defaultdict

from cardmart import schemas
from cardmart.sources.ledger import Ledger
from cardmart.streaming import cards, common


def test_any_arrival_order_gives_the_same_bursts(spark, tmp_path):
    draw, start = random.Random(1), dt.datetime(2022, 10, 5)
    rows = []
    for k in range(300):
        card = draw.choice(["1111", "22-22", "3333", None])
        at = start + dt.timedelta(minutes=30 * draw.randrange(200))
        row = (k // 2 if k % 10 == 0 else k, 1, "tea", "T", "food", None, "accepted", card, 1, at, at)
        rows += [row] * draw.choice([1, 1, 2])
    rows.append((900, 1, "tea", "T", "food", None, "accepted", "1111", 1, start, dt.datetime(2022, 9, 1)))  # too old

    times = defaultdict(dict)
    for row in rows[:-1]:
        if row[7]:
            known = times[row[7]]
            known[row[0]] = min(row[10], known.get(row[0], row[10]))
    want = set()
    for card, known in times.items():
        for id_, at in known.items():
            uses = sum(at - dt.timedelta(hours=6) <= other <= at for other in known.values())
            if uses >= 3:
                want.add((id_, at, uses))

    draw.shuffle(rows)
    for wave in range(3):  # the stream is stopped and started again between waves
        spark.createDataFrame(rows[wave::3], schemas.RAW_TRANSACTION).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = common.transaction_stream(spark, f"{tmp_path}/in")
        common.drain(cards.card_bursts(stream, Ledger(spark, f"{tmp_path}/tables", 4), dt.date(2022, 10, 1), f"{tmp_path}/cp"))
    ledger = Ledger(spark, f"{tmp_path}/tables")
    assert ledger.state["tables"]["uses"]["closed"] == []  # later uses of a card are added to its earlier ones
    got = ledger.rows("bursts").collect()
    assert {(r.transaction_id, r.happened_at, r.uses) for r in got} == want and len(got) == len(want) > 20
