"""User engagement analytics: sessions, funnels, cohorts, searches and traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    struct,
    when,
)

from tallyhouse.functions.evaluation import evaluate_once
from tallyhouse.functions.json import (
    array_length_at,
    integer_at,
    string_at,
    with_json_object,
)
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.text import normalize_term
from tallyhouse.functions.times import week_start
from tallyhouse.operators.cohorts import rolling_distinct_counts, weekly_retention
from tallyhouse.operators.funnels import count_funnel
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.sessions import (
    forward_fill_within_sessions,
    count_paths,
    daily_peak_concurrency,
    with_session_numbers,
)
from tallyhouse.operators.sketches import daily_sketches, distinct_by_period
from tallyhouse.operators.skew import repartition_if_small
from tallyhouse.operators.timeseries import hourly_deviations
from tallyhouse.sources.catalog import (
    EVENT_ORDER,
    SESSION_GAP,
    is_event_type,
    read_deliveries,
    read_events,
    read_table,
)
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import Table

FUNNEL_STEPS = ("visit", "view", "cart", "purchase")


def expand_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's JSON properties into typed columns.

    ``props_status`` is 'ok', 'missing' or 'malformed'. A field of the wrong type becomes null
    without affecting the others. Parsing before deduplication greatly reduces the shuffle size.
    """
    status = (
        when(isnull("props"), "missing")
        .when(isnull("json"), "malformed")
        .otherwise("ok")
    )
    raw_events = repartition_if_small(
        read_table(spark, data_dir, "activity_log"), ["event_id"]
    )
    return (
        with_json_object(raw_events, "props", "json")
        .select(
            "event_id",
            status.alias("props_status"),
            string_at("json", "$.client.platform").alias("platform"),
            string_at("json", "$.client.version").alias("app_version"),
            string_at("json", "$.campaign").alias("campaign"),
            string_at("json", "$.term").alias("term"),
            integer_at("json", "$.latency_ms").alias("latency_ms"),
            array_length_at("json", "$.flags").alias("n_flags"),
        )
        .distinct()
    )


EVENT_PROPERTIES_SQL = """
    SELECT event_id,
           CASE WHEN props IS NULL THEN 'missing' WHEN doc IS NULL THEN 'malformed' ELSE 'ok' END
               AS props_status,
           if(json_type(doc, '$.client.platform') = 'VARCHAR', doc ->> '$.client.platform', NULL)
               AS platform,
           if(json_type(doc, '$.client.version') = 'VARCHAR', doc ->> '$.client.version', NULL)
               AS app_version,
           if(json_type(doc, '$.campaign') = 'VARCHAR', doc ->> '$.campaign', NULL) AS campaign,
           if(json_type(doc, '$.term') = 'VARCHAR', doc ->> '$.term', NULL) AS term,
           if(json_type(doc, '$.latency_ms') IN ('BIGINT', 'UBIGINT'),
              try_cast(doc ->> '$.latency_ms' AS BIGINT), NULL) AS latency_ms,
           if(json_type(doc, '$.flags') = 'ARRAY', json_array_length(doc, '$.flags'), NULL)::INT
               AS n_flags
    FROM (SELECT DISTINCT event_id, props,
                 if(try(json_type(props)) = 'OBJECT', props, NULL) AS doc
          FROM activity_log)
"""


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events on gaps of over 30 minutes, and aggregate per session."""
    events = read_deliveries(
        spark,
        data_dir,
        "account_id",
        "event_ts",
        "product_id",
        when(is_event_type("purchase"), col("amount")).alias("spent"),
        where=all_not_null("account_id", "event_ts"),
    )
    return (
        with_session_numbers(events, ["account_id"], EVENT_ORDER, SESSION_GAP)
        .groupBy("account_id", "session_no")
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            count("*").alias("n_events"),
            count_distinct("product_id").alias("n_products"),
            sum_money("spent").alias("revenue"),
        )
    )


_SESSIONIZED_EVENTS_SQL = """
    SELECT *, sum(starts::INT) OVER (PARTITION BY account_id ORDER BY event_ts, event_id)::BIGINT
              AS session_no
    FROM (SELECT *, coalesce(event_ts > INTERVAL 30 MINUTE + lag(event_ts)
                             OVER (PARTITION BY account_id ORDER BY event_ts, event_id), true)
                    AS starts
          FROM used WHERE account_id IS NOT NULL AND event_ts IS NOT NULL)
"""

ACCOUNT_SESSIONS_SQL = f"""
    WITH used AS (SELECT DISTINCT * FROM activity_log)
    SELECT account_id, session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
           count(*) AS n_events, count(DISTINCT product_id) AS n_products,
           coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS revenue
    FROM ({_SESSIONIZED_EVENTS_SQL}) GROUP BY ALL
"""


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count three-step event type paths in sessions, with last-step transition probabilities."""
    columns = ["account_id", "event_ts", "event_type"]
    events = read_deliveries(spark, data_dir, *columns, where=all_not_null(*columns))
    paths = count_paths(events, ["account_id"], EVENT_ORDER, SESSION_GAP, "event_type")
    return paths.withColumnsRenamed(
        {step: f"{step}_type" for step in ("first", "second", "third")}
    )


SESSION_PATHS_SQL = f"""
    WITH used AS (SELECT DISTINCT * FROM activity_log WHERE event_type IS NOT NULL),
    occurrences AS (
        SELECT account_id, session_no, event_type AS first_type,
               lead(event_type) OVER steps AS second_type,
               lead(event_type, 2) OVER steps AS third_type
        FROM ({_SESSIONIZED_EVENTS_SQL})
        WINDOW steps AS (PARTITION BY account_id, session_no ORDER BY event_ts, event_id))
    SELECT first_type, second_type, third_type, count(*) AS n_occurrences,
           count(DISTINCT (account_id, session_no)) AS n_sessions,
           count(*) / sum(count(*)) OVER (PARTITION BY first_type, second_type) AS next_share
    FROM occurrences WHERE third_type IS NOT NULL GROUP BY first_type, second_type, third_type
"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily peak of concurrent device sessions and when it was first reached."""
    raw_events = read_table(spark, data_dir, "activity_log")
    return daily_peak_concurrency(raw_events, ["device_id"], "event_ts", SESSION_GAP)


PEAK_OPEN_SESSIONS_SQL = """
    WITH used AS (
        SELECT DISTINCT device_id, event_ts FROM activity_log
        WHERE device_id IS NOT NULL AND event_ts IS NOT NULL),
    instants AS (
        SELECT event_ts AS instant FROM used UNION SELECT event_ts::DATE::TIMESTAMP FROM used),
    levels AS (
        SELECT instant, count(DISTINCT device_id) AS n
        FROM instants JOIN used ON event_ts <= instant AND instant < event_ts + INTERVAL 30 MINUTE
        GROUP BY instant)
    SELECT instant::DATE AS activity_date, max(n) AS peak_open,
           first(instant ORDER BY n DESC, instant) AS peak_ts
    FROM levels GROUP BY ALL
"""


def funnel(spark: SparkSession, data_dir: str, within_days: int = 7) -> DataFrame:
    """Count the accounts reaching each funnel step within ``within_days`` of their first visit."""
    raw_events = read_table(spark, data_dir, "activity_log")
    conversion_window = timedelta(days=within_days)
    return count_funnel(
        raw_events,
        ["account_id"],
        EVENT_ORDER,
        "event_type",
        FUNNEL_STEPS,
        conversion_window,
    ).withColumnRenamed("n_reached", "n_accounts")


PURCHASE_FUNNEL_SQL = """
    WITH RECURSIVE steps(step_no, step_name) AS (
        VALUES (1, 'visit'), (2, 'view'), (3, 'cart'), (4, 'purchase')),
    used AS (
        SELECT account_id, step_no, event_ts, rank() OVER (ORDER BY event_ts, event_id) AS place
        FROM activity_log JOIN steps ON event_type = step_name
        WHERE account_id IS NOT NULL AND event_ts IS NOT NULL),
    reached AS (
        SELECT account_id, step_no, min(event_ts) + INTERVAL 168 HOUR AS deadline,
               min(place) AS place
        FROM used WHERE step_no = 1 GROUP BY ALL
        UNION ALL
        SELECT u.account_id, u.step_no, deadline, min(u.place)
        FROM reached r JOIN used u ON u.account_id = r.account_id AND u.step_no = r.step_no + 1
        WHERE u.place > r.place AND event_ts <= deadline GROUP BY ALL)
    SELECT step_no, step_name, count(account_id) AS n_accounts,
           count(account_id) / nullif(lag(count(account_id)) OVER (ORDER BY step_no), 0)
               AS conversion
    FROM steps LEFT JOIN reached USING (step_no) GROUP BY step_no, step_name
"""


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active accounts by cohort (week of first activity) and cohort age in weeks."""
    return weekly_retention(
        read_table(spark, data_dir, "activity_log"), ["account_id"], "event_ts"
    )


WEEKLY_RETENTION_SQL = """
    WITH weeks AS (
        SELECT DISTINCT account_id, date_trunc('week', event_ts)::DATE AS week FROM activity_log
        WHERE account_id IS NOT NULL AND event_ts IS NOT NULL),
    cohorts AS (
        SELECT account_id, min(week) AS cohort_week,
               count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM weeks GROUP BY account_id)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS age_weeks, count(*) AS n_active,
           cohort_size, count(*) / cohort_size AS retained_share
    FROM weeks JOIN cohorts USING (account_id) GROUP BY cohort_week, week, cohort_size
"""


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active account counts per day over trailing 1-, 7- and 28-day windows."""
    raw_events = read_table(spark, data_dir, "activity_log")
    return rolling_distinct_counts(
        raw_events, ["account_id"], "event_ts", spans=(1, 7, 28)
    )


ROLLING_ACTIVE_ACCOUNTS_SQL = """
    WITH days AS (
        SELECT DISTINCT account_id, event_ts::DATE AS day FROM activity_log
        WHERE account_id IS NOT NULL AND event_ts IS NOT NULL)
    SELECT activity_date, count(DISTINCT account_id) FILTER (day = activity_date) AS active_1d,
           count(DISTINCT account_id) FILTER (day > activity_date - 7) AS active_7d,
           count(DISTINCT account_id) AS active_28d
    FROM (SELECT DISTINCT day AS activity_date FROM days)
    JOIN days ON day BETWEEN activity_date - 27 AND activity_date GROUP BY activity_date
"""


def approx_active_accounts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate active accounts per day, week, month and overall from stored daily sketches.

    The log is scanned once to build ``daily_account_sketches``; all periods are rolled up from it.
    """
    work_dir = work_dir or create_scratch_folder(spark, "active-accounts")
    sketches = daily_sketches(
        read_table(spark, data_dir, "activity_log"), "account_id", "event_ts"
    )
    table = Table(spark, f"{work_dir}/daily_account_sketches", sketches.schema)
    table.replace(sketches)
    return distinct_by_period(table.read()).withColumnRenamed(
        "estimate", "approx_accounts"
    )


def traffic_anomalies(
    spark: SparkSession, data_dir: str, baseline_days: int = 14
) -> DataFrame:
    """Compute z-scores of hourly arrivals per event type against the same hour on prior days."""
    events = read_events(spark, data_dir, "event_type", "received_ts")
    return hourly_deviations(events, "event_type", "received_ts", baseline_days)


TRAFFIC_SCORES_SQL = """
    WITH counts AS (
        SELECT event_type, date_trunc('hour', received_ts) AS hour_start,
               count(DISTINCT event_id) AS n
        FROM activity_log GROUP BY ALL),
    span AS (
        SELECT min(hour_start)::DATE AS first_day, max(hour_start)::DATE AS last_day FROM counts),
    grid AS (
        SELECT event_type,
               unnest((SELECT range(first_day, last_day + 1, INTERVAL 1 HOUR) FROM span))
                   AS hour_start
        FROM (SELECT DISTINCT event_type FROM counts WHERE event_type IS NOT NULL)),
    filled AS (
        SELECT event_type, hour_start, coalesce(n, 0) AS n_events
        FROM grid LEFT JOIN counts USING (event_type, hour_start))
    SELECT *, avg(n_events) OVER earlier AS baseline,
           CASE WHEN min(n_events) OVER earlier < max(n_events) OVER earlier
                THEN (n_events - baseline) / stddev_samp(n_events) OVER earlier END AS z_score
    FROM filled
    WINDOW earlier AS (PARTITION BY event_type, hour(hour_start) ORDER BY hour_start
                       ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
    QUALIFY hour_start >= (SELECT first_day + 14 FROM span)
"""


def top_search_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank each week's most frequent search terms, ignoring case and spacing."""
    searches = read_table(spark, data_dir, "activity_log").where(
        is_event_type("search") & all_not_null("event_ts", "props")
    )
    counts = (
        with_json_object(searches, "props", "json")
        .withColumn("term", evaluate_once(normalize_term(string_at("json", "$.term"))))
        .where(col("term") != "")
        .select(
            "event_id", "account_id", week_start("event_ts").alias("week_start"), "term"
        )
        .distinct()
        .groupBy("week_start", "term")
        .agg(
            count("*").alias("n_searches"),
            count_distinct("account_id").alias("n_accounts"),
        )
    )
    top_terms = top_k(counts, [desc("n_searches"), "term"], k, ["week_start"])
    return top_terms.select("week_start", "place", "term", "n_searches", "n_accounts")


TOP_SEARCH_TERMS_SQL = """
    WITH searches AS (
        SELECT DISTINCT event_id, account_id, date_trunc('week', event_ts)::DATE AS week_start,
               regexp_replace(trim(lower(try(props ->> '$.term')), ' '), ' +', ' ', 'g') AS term
        FROM activity_log
        WHERE event_type = 'search' AND event_ts IS NOT NULL
          AND try(json_type(props, '$.term')) = 'VARCHAR')
    SELECT week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, term))::INT AS place,
           term, count(*) AS n_searches, count(DISTINCT account_id) AS n_accounts
    FROM searches WHERE term <> '' GROUP BY week_start, term QUALIFY place <= 20
"""


def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view and purchase conversions and attributed revenue for each search term.

    Each event is attributed to the account's latest search in the same session (last touch), so no
    purchase is double-counted. A search without a valid term ends the previous search's
    attribution but is not reported. Terms are normalized for case and spacing. Signed-out events
    and events with a null timestamp are excluded.
    """
    log = read_table(spark, data_dir, "activity_log").where(
        all_not_null("account_id", "event_ts")
    )
    log = log.withColumn("props", when(is_event_type("search"), col("props")))
    term = normalize_term(string_at("json", "$.term")).alias("term")
    events = with_json_object(log, "props", "json").select(
        "account_id",
        *EVENT_ORDER,
        "event_type",
        when(is_event_type("purchase"), col("amount")).alias("spent"),
        when(is_event_type("search"), struct("event_id", term)).alias("search"),
    )
    events = materialize(events, "searching-events")
    searches = (
        forward_fill_within_sessions(
            events, ["account_id"], EVENT_ORDER, SESSION_GAP, "search"
        )
        .where(col("search.term") != "")
        .groupBy("account_id", "search.event_id", "search.term")
        .agg(
            bool_or(is_event_type("view")).alias("viewed"),
            bool_or(is_event_type("purchase")).alias("bought"),
            F.sum("spent").alias("spent"),
        )
    )
    return searches.groupBy("term").agg(
        count("*").alias("n_searches"),
        count_if("viewed").alias("n_with_view"),
        count_if("bought").alias("n_with_purchase"),
        (count_if("bought") / count("*")).alias("conversion"),
        sum_money("spent").alias("revenue"),
    )


SEARCH_CONVERSION_SQL = f"""
    WITH used AS (SELECT DISTINCT * FROM activity_log),
    stretches AS (
        SELECT *, regexp_replace(trim(lower(try(props ->> '$.term')), ' '), ' +', ' ', 'g') AS text,
               event_type = 'search' AND try(json_type(props, '$.term')) = 'VARCHAR' AS has_term,
               count(*) FILTER (event_type = 'search')
               OVER (PARTITION BY account_id, session_no ORDER BY event_ts, event_id) AS search_no
        FROM ({_SESSIONIZED_EVENTS_SQL})),
    searches AS (
        SELECT max(text) FILTER (has_term) AS term, bool_or(event_type = 'view') AS viewed,
               bool_or(event_type = 'purchase') AS bought,
               sum(amount) FILTER (event_type = 'purchase') AS spent
        FROM stretches GROUP BY account_id, session_no, search_no)
    SELECT term, count(*) AS n_searches, count(*) FILTER (viewed) AS n_with_view,
           count(*) FILTER (bought) AS n_with_purchase, n_with_purchase / n_searches AS conversion,
           coalesce(sum(spent), 0) AS revenue
    FROM searches WHERE term <> '' GROUP BY term
"""
