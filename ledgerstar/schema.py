"""Table schemas and the business vocabulary of the payment scheme.

Vocabulary is data: queries take these values as default parameters and never
inline them, so a scheme with other operation ids or account kinds only needs
different arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Operation ids of the `operations` dimension (op_id -> op_name):
# 0 AUTO_DISCOUNT, 1 PAY_USER, 2 CONVERT, 3 WITHDRAW_FEE, 4 PURCHASE_BONUS,
# 5 MONTHLY_FEE, 6 CARD_TOPUP, 7 QR_CHARGE, 8 MEMBER_FEE, 9 INTERNAL,
# 10 VARIABLE_FEE, 11 DONATION, 12 BANK_WITHDRAW.
AUTO_DISCOUNT = 0
PAY_USER = 1
CONVERT = 2
WITHDRAW_FEE = 3
PURCHASE_BONUS = 4
MONTHLY_FEE = 5
CARD_TOPUP = 6
QR_CHARGE = 7
MEMBER_FEE = 8
INTERNAL = 9
VARIABLE_FEE = 10
DONATION = 11
BANK_WITHDRAW = 12

# Payment operations (app payment, QR charge).
PAYMENT_OPS = (PAY_USER, QR_CHARGE)
# Cash-back operations (shop discount, scheme bonus).
CASHBACK_OPS = (AUTO_DISCOUNT, PURCHASE_BONUS)
# Fee operations that are the scheme's revenue.
REVENUE_OPS = (WITHDRAW_FEE, MONTHLY_FEE, MEMBER_FEE, VARIABLE_FEE)
# Money entering members' balances (card top-up, purchase bonus) and leaving
# them (conversion to euro, monthly and variable fees), for the cash flow.
CASH_IN_OPS = (CARD_TOPUP, PURCHASE_BONUS)
CASH_OUT_OPS = (CONVERT, MONTHLY_FEE, VARIABLE_FEE)
# Operations taking money out of the scheme.
OUTFLOW_OPS = (CONVERT, BANK_WITHDRAW)

# Account kind classes, lower case; stored values vary in case and accents.
CONSUMER = "consumer"
COMPANY = "company"
FREELANCER = "freelancer"
ASSOCIATION = "association"
OPERATOR = "operator"
KIND_CLASSES = (CONSUMER, COMPANY, FREELANCER, ASSOCIATION, OPERATOR)
BUSINESS_KINDS = (COMPANY, FREELANCER)
RETAIL_KINDS = (CONSUMER,)
EXCLUDED_KINDS = (ASSOCIATION, OPERATOR)

LEDGER_KEY = ["tx_id", "date_id", "tx_time", "op_id", "sender_id", "receiver_id", "amount"]
LEDGER_COLUMNS = LEDGER_KEY + ["loaded_at"]

LEDGER = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("date_id", T.StringType()),
    T.StructField("tx_time", T.StringType()),
    T.StructField("op_id", T.IntegerType()),
    T.StructField("sender_id", T.StringType()),
    T.StructField("receiver_id", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("loaded_at", T.TimestampType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("signup_id", T.StringType()),
    T.StructField("signup_time", T.StringType()),
    T.StructField("age", T.DecimalType(5, 2)),
    T.StructField("address_id", T.IntegerType()),
    T.StructField("postcode", T.DecimalType(10, 2)),
    T.StructField("paid_capital", T.StringType()),
    T.StructField("in_association", T.StringType()),
    T.StructField("available_balance", T.DecimalType(10, 2)),
])

ACCOUNT_EXTRACTS = T.StructType(ACCOUNTS.fields + [T.StructField("extracted_at", T.TimestampType())])

OPERATIONS = T.StructType([
    T.StructField("op_id", T.IntegerType()),
    T.StructField("op_name", T.StringType()),
    T.StructField("description", T.StringType()),
])

DATES = T.StructType([
    T.StructField("date_id", T.StringType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("yr", T.DecimalType(5, 1)),
    T.StructField("mo", T.DecimalType(5, 1)),
    T.StructField("dy", T.DecimalType(5, 1)),
    T.StructField("dow", T.DecimalType(5, 1)),
])

ADDRESSES = T.StructType([
    T.StructField("address_id", T.IntegerType()),
    T.StructField("street", T.StringType()),
    T.StructField("coords", T.StringType()),
])

MODEL_PARAMS = T.StructType([
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("data_start", T.DateType()),
    T.StructField("data_end", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("op_categories", T.ArrayType(T.StringType())),
    T.StructField("kind_categories", T.ArrayType(T.StringType())),
    T.StructField("params", MODEL_PARAMS),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("model_path", T.StringType()),
])

TREE_NODE = T.StructType([
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

MODEL_TREES = T.StructType([
    T.StructField("model_path", T.StringType()),
    T.StructField("tree_no", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("nodes", T.ArrayType(TREE_NODE)),
])

TABLE_SCHEMAS = {
    "ledger": LEDGER,
    "accounts": ACCOUNTS,
    "account_extracts": ACCOUNT_EXTRACTS,
    "operations": OPERATIONS,
    "dates": DATES,
    "addresses": ADDRESSES,
    "model_runs": MODEL_RUNS,
    "model_trees": MODEL_TREES,
}
