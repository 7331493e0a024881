"""Shop purchases whose cash-back has not arrived in time, reported while the ledger arrives as a stream.

Purchases wait for their cash-back until they are due. What a batch leaves behind is small: the purchases still waiting, the
cash-back that a later purchase may still match, and how far the ledger has come. Each batch reads only what the one before
it has left, so nothing is kept longer than it can matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar import schema as S
from ledgerstar.operators.ledger import full_ids, purchase_filter, short_ids, with_receiver, with_sender
from ledgerstar.plans.sql_common import BASE_CTES
from ledgerstar.streaming.ledger_stream import LedgerStream

WAITING = T.StructType([*S.LEDGER.fields, T.StructField("due_at", T.TimestampType())])
CASHBACK = T.StructType([T.StructField("tx_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())])
CLOCK = T.StructType([T.StructField("now", T.TimestampType())])
#: Cash-back may be loaded this long before its purchase.
EARLY = dt.timedelta(days=120)


class MissingCashbackStream(LedgerStream):
    """A ledger stream that reports purchases without cash-back ``wait`` after they were loaded.

    New files hold rows in order of ``loaded_at``; only transfers delivered before may come again at any time. Each purchase
    is reported once, in the batch that takes the ledger past its due time. Batches and restarts change nothing.
    """

    def __init__(self, *args, wait: dt.timedelta = dt.timedelta(days=7), **kwargs):
        super().__init__(*args, **kwargs)
        self.wait = wait

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Copies of earlier transfers are dropped below, but they too show how far the ledger has come.
        self.latest = batch.agg(F.max("loaded_at")).first()[0]
        super().process_batch(batch, batch_id)

    def _left_before(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """What the last finished batch before this one has left behind."""
        last = self.committed().where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        return self._read(self.state_path(name), schema).where(F.col("batch_id") == F.lit(last)).select(schema.names)

    def _write_state(self, rows: DataFrame, batch_id: int, attempt: str) -> None:
        """Called with the rows of a batch that were never delivered before."""
        before = self._left_before("clock", CLOCK, batch_id).first()
        now = max((t for t in (self.latest, before and before["now"]) if t is not None), default=None)
        if now is None:
            return
        # Only payments can be purchases, so no other row is moved to its accounts.
        payments = short_ids(rows.where(F.col("op_id").isin(*S.PAYMENT_OPS)))
        parties = full_ids(with_receiver(with_sender(payments, self.accounts, with_details=False), self.accounts))
        bought = parties.where(purchase_filter()).withColumn("due_at", F.col("loaded_at") + F.lit(self.wait)).select(WAITING.names)
        waiting = self._left_before("waiting", WAITING, batch_id).unionByName(bought)
        paid = rows.where(F.col("op_id").isin(*S.CASHBACK_OPS)).select(CASHBACK.names)
        cashback = self._left_before("cashback", CASHBACK, batch_id).unionByName(paid)
        times = cashback.select(F.col("tx_id").alias("paid_id"), F.col("loaded_at").alias("paid_at"))
        in_time = (F.col("tx_id") == F.col("paid_id")) & F.col("paid_at").between(F.col("loaded_at") - F.lit(EARLY), F.col("due_at"))
        unpaid = waiting.join(times, in_time, "left_anti").withColumn("late", F.col("due_at") < F.lit(now)).persist()
        self._append(unpaid.where("late").drop("late"), self.state_path("missing"), batch_id, attempt)
        self._append(unpaid.where("not late").drop("late"), self.state_path("waiting"), batch_id, attempt)
        unpaid.unpersist()
        self._append(cashback.where(F.col("loaded_at") >= F.lit(now - EARLY)), self.state_path("cashback"), batch_id, attempt)
        self._append(self.spark.createDataFrame([(now,)], CLOCK), self.state_path("clock"), batch_id, attempt)

    def missing(self) -> DataFrame:
        """All purchases reported so far, with the time their cash-back was due."""
        return self._read(self.state_path("missing"), WAITING).select(WAITING.names)


MISSING_CASHBACK_SQL = f"""
WITH {BASE_CTES}
SELECT tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount, loaded_at, loaded_at + INTERVAL 7 DAY AS due_at FROM pu
WHERE loaded_at + INTERVAL 7 DAY < (SELECT max(loaded_at) FROM ledger) AND NOT EXISTS (
  SELECT 1 FROM dl WHERE dl.tx_id = pu.tx_id AND dl.op_id IN (0, 4)
    AND dl.loaded_at BETWEEN pu.loaded_at - INTERVAL 120 DAY AND pu.loaded_at + INTERVAL 7 DAY)
"""
