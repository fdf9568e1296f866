"""Parse the payment provider's settlement lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, split, trim, when

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.operators.changes import latest_per_key

# The provider's line format. Fields are unquoted, and the memo takes the rest of the line.
FIELDS = ("payment_ref", "order_ref", "paid_ts", "amount", "memo")
TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
AMOUNT_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"

# Statuses of payment lines that fail validation.
REJECTED_STATUSES = ("short", "no_ref", "bad_time", "bad_amount")


def parse_settlement_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding a ``status`` column and the five typed ``FIELDS``.

    The status is 'ok', 'blank', 'header' or one of ``REJECTED_STATUSES``. The fields are null
    unless the status is 'ok'. Malformed lines never raise an error.
    """
    parts = split("raw_line", ",", len(FIELDS))
    split_df = lines_df.withColumns(
        {name: trim(get(parts, i)) for i, name in enumerate(FIELDS)}
    )
    payment_ref, order_ref, paid_ts, amount, memo = map(col, FIELDS)
    typed_df = split_df.withColumns(
        {
            "paid_ts": when(
                paid_ts.rlike(rf"\A{TIME_PATTERN}\z"), paid_ts.try_cast("timestamp_ntz")
            ),
            "amount": when(
                amount.rlike(rf"\A{AMOUNT_PATTERN}\z"), amount.try_cast("decimal(12,2)")
            ),
        }
    )
    status = (
        when(col("raw_line").isNull() | (trim("raw_line") == ""), "blank")
        .when(payment_ref == "payment_ref", "header")
        .when(memo.isNull(), "short")
        .when((payment_ref == "") | (order_ref == ""), "no_ref")
        .when(paid_ts.isNull(), "bad_time")
        .when(amount.isNull(), "bad_amount")
        .otherwise("ok")
    )
    return (
        typed_df.withColumn("status", evaluate_once(status))
        .withColumn("memo", when(memo != "", memo))
        .withColumns({name: when(col("status") == "ok", col(name)) for name in FIELDS})
    )


PARSED_SETTLEMENT_LINES_SQL = """
    SELECT line_id, payment_ref, order_ref, try_cast(time_text AS TIMESTAMP) AS paid_ts,
           try_cast(amount_text AS DECIMAL(12,2)) AS amount, nullif(memo, '') AS memo,
           CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
                WHEN payment_ref = 'payment_ref' THEN 'header'
                WHEN len(parts) < 5 THEN 'short'
                WHEN payment_ref = '' OR order_ref = '' THEN 'no_ref'
                WHEN strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                     IS DISTINCT FROM time_text THEN 'bad_time'
                WHEN translate(amount_text, '123456789', '000000000') NOT IN (
                     SELECT sign || repeat('0', digits) || cents
                     FROM unnest(['', '-']) s(sign), range(1, 11) d(digits),
                          unnest(['', '.0', '.00']) c(cents)) THEN 'bad_amount'
                ELSE 'ok' END AS status
    FROM (SELECT *, trim(parts[1], ' ') AS payment_ref, trim(parts[2], ' ') AS order_ref,
                 trim(parts[3], ' ') AS time_text, trim(parts[4], ' ') AS amount_text,
                 trim(array_to_string(parts[5:], ','), ' ') AS memo
          FROM (SELECT *, string_split(raw_line, ',') AS parts FROM payment_lines))
"""


def get_current_payments(lines_df: DataFrame) -> DataFrame:
    """Return the order, timestamp and amount of the latest valid record per ``payment_ref``."""
    valid_df = parse_settlement_lines(lines_df).where(col("status") == "ok")
    versions_df = valid_df.select(
        "payment_ref", "line_id", "order_ref", "paid_ts", "amount"
    )
    return latest_per_key(versions_df, ["payment_ref"], ["line_id"])


CURRENT_PAYMENTS_SQL = f"""
    FROM ({PARSED_SETTLEMENT_LINES_SQL}) WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY payment_ref)
"""
