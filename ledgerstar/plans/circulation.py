"""Which accounts keep the money moving: how much of the circulating money passes through each.

Money at an account moves on to those it pays, in proportion to what it has paid them. In each round a part of it leaves
the circle and starts anew, spread over all accounts; so does the money of accounts that pay nobody. The score is the share
of money found at an account in the long run.

The scores are a sum of rounds, each a join of the payment pairs with the last round's amounts and an aggregate by payee.
Once the amounts shrink at nearly the same rate everywhere, all further rounds are known within narrow bounds, and the sum
ends there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.ledger import full_id, merge_copies, short_ids
from ledgerstar.plans.store import remove_folder
from ledgerstar.schema import PAYMENT_OPS


def payment_pairs(tables, ops=PAYMENT_OPS) -> DataFrame:
    """What each account has paid each other one: payer, payee (both as ``short_id`` gives them) and paid."""
    payments = tables.ledger.where(F.col("op_id").isin(*ops) & (F.col("amount") > 0) & (F.col("sender_id") != F.col("receiver_id")))
    payments = short_ids(payments)
    payments = payments if tables.unique_ledger else merge_copies(payments)
    return payments.groupBy(F.col("sender_id").alias("payer"), F.col("receiver_id").alias("payee")).agg(F.sum("amount").alias("paid"))


def circulation_rank(tables, folder: str, stays: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """Score and received amount of every account that paid or was paid.

    ``stays`` is the part of the money that each round passes on. Each score is within ``tolerance`` of the exact one.
    Every round is written below ``folder``, which must be new, so a lost executor costs one round at most.
    """
    spark = tables.spark

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = kept(payment_pairs(tables), "pairs")
    given = pairs.groupBy("payer").agg(F.sum("paid").alias("given"))
    received = pairs.groupBy("payee").agg(F.sum("paid").alias("received"))
    # The rounds know accounts by number, as every round moves all pairs.
    members = kept(given.join(received, given["payer"] == received["payee"], "full").select(
        F.monotonically_increasing_id().alias("number"), F.coalesce("payer", "payee").alias("account_id"), "given",
        F.coalesce(F.col("received").cast("double"), F.lit(0.0)).alias("received")), "members")
    payers = members.select(F.col("account_id").alias("payer"), F.col("number").alias("payer_number"), "given")
    payees = members.select(F.col("account_id").alias("payee"), F.col("number").alias("payee_number"))
    shares = kept(pairs.join(payers, "payer").drop("payer").join(payees, "payee").select(
        F.col("payer_number").alias("payer"), F.col("payee_number").alias("payee"),
        (F.col("paid").cast("double") / F.col("given").cast("double")).alias("share")), "shares")
    pays = F.col("given").isNotNull().alias("pays")
    n, n_idle = members.agg(F.count(F.lit(1)), F.count_if(F.col("given").isNull())).first()
    if not n:
        return members.select(full_id("account_id").alias("account_id"), F.lit(0.0).alias("score"), "received")

    start = (1 - stays) / n
    state = members.select("number", pays, F.lit(0.0).alias("score"), F.lit(start).alias("now"))
    idle, done = n_idle * start, 0
    while True:
        done += 1
        moved = shares.join(state.select(F.col("number").alias("payer"), "now"), "payer").groupBy(
            F.col("payee").alias("number")).agg(F.sum(F.col("share") * F.col("now")).alias("moved"))
        state = kept(state.join(moved, "number", "left").select(
            "number", "pays", (F.col("score") + F.col("now")).alias("score"), F.col("now").alias("before"),
            (stays * (F.coalesce("moved", F.lit(0.0)) + idle / n)).alias("now")), f"round-{done}")
        if done > 1:
            remove_folder(spark, f"{folder}/round-{done - 1}")
        rate = F.when(F.col("before") > 0, F.col("now") / F.col("before")).when(F.col("now") > 0, math.inf)
        idle, least, most, weight = state.agg(
            F.coalesce(F.sum(F.when(~F.col("pays"), F.col("now"))), F.lit(0.0)), F.min(rate), F.max(rate), F.max(F.col("now") / F.col("score"))).first()
        # If every amount shrinks at a rate between least and most, so do all sums of amounts in later rounds.
        if most < 1:
            low, high = 1 / (1 - least), 1 / (1 - most)
            if weight * (high - low) / 2 <= tolerance:
                rest = (low + high) / 2
                break
        if stays**done <= tolerance * start:  # all the money that is left is too little to matter to anyone
            rest = 1 / (1 - stays)
            break
    return state.join(members, "number").select(
        full_id("account_id").alias("account_id"), (F.col("score") + rest * F.col("now")).alias("score"), "received")
