"""A hand-worked fixture of four stores, five devices and thirteen
transaction rows, small enough to check every answer by hand.  Names,
addresses and card numbers are made up for the test."""

import datetime as dt
from decimal import Decimal

from cardmart import schemas

CUTOFF = dt.date(2022, 10, 1)
RUN_TS = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


STORES = [
    (1, "Alpha", "1 Main St", "Lisbon", "PT", ts("2022-10-01 09:00:00"), "Cafe", 100),
    (2, "Beta", None, None, "PT", ts("2022-10-02 09:00:00"), "Cafe", 100),
    (3, "Old", "3 Old St", "Berlin", "DE", ts("2022-09-30 23:59:59"), "Hotel", 100),
    (4, "NoOwner", "4 Side St", "Paris", "FR", ts("2022-10-02 09:00:00"), "Bar", None),
]

DEVICES = [(10, 1, 1), (11, 2, 1), (20, 1, 2), (30, 3, 3), (40, 1, None)]


def _t(id_, dev, name, sku, cat, amount, status, card, cvv, created, happened):
    return (id_, dev, name, sku, cat, None if amount is None else Decimal(amount), status, card,
            cvv, ts(created), ts(happened))


TRANSACTIONS = [
    _t(1, 10, "green TEA,", "A", "food", 10, "accepted", "0000 0001", 111,
       "2022-10-03 10:00:50", "2022-10-03 10:00:50"),
    _t(1, 10, "Green Tea", "A", "FOOD!", 10, "accepted", "0000-0001", 111,
       "2022-10-03 10:00:50", "2022-10-03 10:00:50"),
    _t(2, 10, "green tea", "A", "food", 20, "accepted", None, None,
       "2022-10-03 10:01:10", "2022-10-03 10:01:10"),
    _t(3, 11, "cake", "B", None, 30, "refused", "00000003", 333,
       "2022-10-03 10:05:10", "2022-10-03 10:05:10"),
    _t(4, 11, "cake", "B", "food", 40, "accepted", "00000004", 444,
       "2022-10-03 10:10:00", "2022-10-03 10:10:00"),
    _t(5, 10, "green tea", "A", "food", 50, "accepted", "00000005", 555,
       "2022-10-03 10:20:00", "2022-10-03 10:20:00"),
    _t(5, 10, "cake", "B", "food", 50, "accepted", "00000005", 555,
       "2022-10-03 10:20:00", "2022-10-03 10:20:00"),
    _t(6, 10, "green tea", "A", "food", 50, "accepted", "00000006", 666,
       "2022-10-03 10:30:00", None),
    _t(7, 20, "soup", "C", "food", 25, "cancelled", "00000007", 777,
       "2022-10-03 11:00:00", "2022-10-03 11:00:00"),
    _t(8, 20, "soup", "C", "food", 75, "accepted", "00000008", 888,
       "2022-10-03 11:30:00", "2022-10-03 11:30:00"),
    _t(9, 30, "room", "D", "stay", 500, "accepted", "00000009", 999,
       "2022-10-03 12:00:00", "2022-10-03 12:00:00"),
    _t(10, 10, "green tea", "A", "food", None, "accepted", "00000010", 100,
       "2022-10-03 12:00:00", "2022-09-30 12:00:00"),
    _t(11, None, "green tea", "A", "food", 5, "accepted", "00000011", 110,
       "2022-10-03 12:00:00", "2022-10-03 12:00:00"),
]


def micro_model(spark):
    from cardmart.plans.model import Model
    return Model(spark.createDataFrame(STORES, schemas.RAW_STORE),
                 spark.createDataFrame(DEVICES, schemas.RAW_DEVICE),
                 spark.createDataFrame(TRANSACTIONS, schemas.RAW_TRANSACTION),
                 cutoff=CUTOFF, run_ts=RUN_TS)
