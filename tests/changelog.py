"""Builders of small change logs for tests (made-up rows)."""
import datetime as dt
from decimal import Decimal

SALES_LOG = ("source string, op string, txn_id bigint, version bigint, seq bigint, ts timestamp, "
             "before struct<sales_id:bigint,good_id:bigint,sales_time:timestamp,sales_qty:int>, "
             "after struct<sales_id:bigint,good_id:bigint,sales_time:timestamp,sales_qty:int>")
GOODS_LOG = ("source string, op string, txn_id bigint, version bigint, seq bigint, ts timestamp, "
             "before struct<goods_id:bigint,good_name:string,good_price:decimal(12,2)>, "
             "after struct<goods_id:bigint,good_name:string,good_price:decimal(12,2)>")
GOODS = "goods_id bigint, good_name string, good_price decimal(12,2)"
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


class SalesLog:
    """Appends sales changes one commit at a time; sale images are (id, good, qty)."""

    def __init__(self, source="s1"):
        self.source, self.rows, self.version, self.seq = source, [], 0, 0

    def _img(self, sale):
        return None if sale is None else (sale[0], sale[1], T0, sale[2])

    def commit(self, *changes, aborted=False):
        self.version += 1
        for op, before, after in changes:
            self.seq += 1
            ts = T0 + dt.timedelta(minutes=self.seq)
            self.rows.append((self.source, op, self.version, None if aborted else self.version, self.seq, ts,
                              self._img(before), self._img(after)))
        return self

    def ts_now(self):
        return T0 + dt.timedelta(minutes=self.seq)


def money(x):
    return Decimal(x)
