"""Searched-CASE classifications: buyer age bands and money-flow types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar import schema as S
from ledgerstar.functions.kinds import kind_class

# Closed integer age bands (lower, upper, label); above the last upper bound
# is "66+", anything else (fractions between bands, under 18) is "Unknown".
AGE_BANDS = [(18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"), (46, 55, "46-55"), (56, 65, "56-65")]
OLDEST_BAND = (65, "66+")
UNKNOWN_BAND = "Unknown"


def age_band(age: Column | str) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for low, high, label in AGE_BANDS:
        cond = (a >= low) & (a <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(a > OLDEST_BAND[0], OLDEST_BAND[1]).otherwise(UNKNOWN_BAND)


# Flow types in rule order; the first matching rule wins, the rest is "other".
FLOW_TYPES = [
    "shop_payment", "user_transfer", "business_transfer", "app_topup", "shop_topup",
    "council_cashback", "shop_cashback", "donation", "member_fee", "monthly_fee",
    "variable_fee", "bank_withdrawal", "withdrawal_fee", "euro_conversion", "other",
]


def flow_type(op_id: Column | str, sender_kind: Column | str, receiver_kind: Column | str) -> Column:
    """Money-flow class of a ledger row from its operation and the two kinds."""
    op = F.col(op_id) if isinstance(op_id, str) else op_id
    s_cls = kind_class(sender_kind)
    r_cls = kind_class(receiver_kind)
    s_con = F.coalesce(s_cls == S.CONSUMER, F.lit(False))
    r_con = F.coalesce(r_cls == S.CONSUMER, F.lit(False))
    s_bus = F.coalesce(s_cls.isin(*S.BUSINESS_KINDS), F.lit(False))
    r_bus = F.coalesce(r_cls.isin(*S.BUSINESS_KINDS), F.lit(False))
    pay = op.isin(*S.PAYMENT_OPS)
    return (
        F.when(pay & s_con & r_bus, "shop_payment")
        .when((op == S.PAY_USER) & s_con & r_con, "user_transfer")
        .when(pay & s_bus & r_bus, "business_transfer")
        .when(op == S.CARD_TOPUP, "app_topup")
        .when((op == S.PAY_USER) & s_bus & r_con, "shop_topup")
        .when(op == S.PURCHASE_BONUS, "council_cashback")
        .when(op == S.AUTO_DISCOUNT, "shop_cashback")
        .when(op == S.DONATION, "donation")
        .when(op == S.MEMBER_FEE, "member_fee")
        .when(op == S.MONTHLY_FEE, "monthly_fee")
        .when(op == S.VARIABLE_FEE, "variable_fee")
        .when(op == S.BANK_WITHDRAW, "bank_withdrawal")
        .when(op == S.WITHDRAW_FEE, "withdrawal_fee")
        .when(op == S.CONVERT, "euro_conversion")
        .otherwise("other")
    )
