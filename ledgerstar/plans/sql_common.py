"""Common table expressions shared by the reference SQL of the catalogue.

The reference SQL restates each query over the raw tables (registered as
views under their table names) so that a second engine can check the Spark
plans; it is test material, not an execution path.
"""

# Kind classes ignoring case and accents (blanks kept).
KIND_CLASS_SQL = (
    "CASE WHEN lower(strip_accents({c})) IN ('consumer','company','freelancer','association','operator') "
    "THEN lower(strip_accents({c})) END"
)
# Real dates written yyyyMMdd.
DATE_ID_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"

DEDUP_CTE = """dl AS (
  SELECT tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount, min(loaded_at) AS loaded_at
  FROM ledger GROUP BY tx_id, date_id, tx_time, op_id, sender_id, receiver_id, amount
)"""

ACCOUNTS_CTE = f"""acc AS (
  SELECT account_id, kind, {KIND_CLASS_SQL.format(c="kind")} AS cls, age, address_id, signup_id FROM accounts
)"""

CALENDAR_CTE = """cal AS (
  SELECT date_id, full_date, CAST(yr AS INTEGER) AS yr, CAST(mo AS INTEGER) AS mo,
         CAST(dy AS INTEGER) AS dy, CAST(dow AS INTEGER) AS dow FROM dates
)"""

# Deduplicated rows with the classes of both parties (null when unknown).
PARTIES_CTE = """pr AS (
  SELECT dl.*, s.cls AS s_cls, r.cls AS r_cls, s.age AS s_age, s.address_id AS s_address_id
  FROM dl LEFT JOIN acc s ON dl.sender_id = s.account_id LEFT JOIN acc r ON dl.receiver_id = r.account_id
)"""

PURCHASE_CTE = """pu AS (
  SELECT * FROM pr WHERE op_id IN (1, 7) AND s_cls = 'consumer' AND r_cls IN ('company', 'freelancer')
)"""

BASE_CTES = ",\n".join([DEDUP_CTE, ACCOUNTS_CTE, CALENDAR_CTE, PARTIES_CTE, PURCHASE_CTE])
