"""Dashboard reports: paginated verdicts, summary totals, job status and match rate trends."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from ledgermatch.functions.clock import truncate_to_day, seconds_between, time_ago
from ledgermatch.functions.columns import zero_fill_exprs
from ledgermatch.functions.money import total
from ledgermatch.functions.verdicts import is_rollback, result_group
from ledgermatch.operators.joins import union_all
from ledgermatch.operators.ledger import FIRST_VERDICTS_SQL, first_verdicts
from ledgermatch.policy import PERIOD_CLOSE
from ledgermatch.schemas import RESULTS
from ledgermatch.sources.books import Books

VIEWS = ("all", "out_of_order", "large", "recent")
_RESULT_OF_VIEW = {"out_of_order": "OUT_OF_ORDER", "large": "LARGE_TRANSACTION"}


def filter_results(verdicts: DataFrame, view: str) -> DataFrame:
    """Filter verdicts by the view's result type, or return all verdicts if the view has none."""
    return (
        verdicts.filter(col("result") == _RESULT_OF_VIEW[view])
        if view in _RESULT_OF_VIEW
        else verdicts
    )


def view_order(view: str) -> list[Column]:
    """Return newest-first sort keys: by timestamp for the ``recent`` view and by ID for all others."""
    return (
        [desc("created_at"), desc("recon_id")]
        if view == "recent"
        else [desc("recon_id")]
    )


def paginate(
    df: DataFrame, order_by: Sequence[Column], pages: range, per_page: int
) -> DataFrame:
    """Return consecutive pages of rows with ``page_no`` and ``line_no``. Runs as a top-k, avoiding a full sort."""
    if not pages or pages.start < 1 or per_page < 1:
        raise ValueError("pages count from 1 and hold at least one row")
    page_rows = (
        df.orderBy(*order_by)
        .offset((pages.start - 1) * per_page)
        .limit(len(pages) * per_page)
    )
    index = row_number().over(Window.orderBy(*order_by)) - 1
    page_no = (floor(index / per_page) + pages.start).cast("int")
    return page_rows.withColumns({"page_no": page_no, "line_no": index % per_page + 1})


def page_info(n_rows: int, per_page: int) -> list[Column]:
    return [
        lit(n_rows).cast("bigint").alias("total"),
        (col("page_no") > 1).alias("has_prev"),
        (col("page_no") * per_page < n_rows).alias("has_next"),
    ]


def result_pages(
    verdicts: DataFrame,
    views: Sequence[str],
    pages: range,
    now: datetime,
    per_page: int = 10,
) -> DataFrame:
    """Return pages of verdicts for each view, with badges, relative times and pagination metadata.

    Pagination metadata is based on the unfiltered row count.
    """
    view_pages = [
        paginate(
            filter_results(verdicts, view), view_order(view), pages, per_page
        ).withColumn("view", lit(view))
        for view in views
    ]
    return union_all(view_pages).select(
        col("view").alias("filter_name"),
        "page_no",
        "line_no",
        "recon_id",
        "gtw_txn_id",
        "gateway_status",
        "result",
        "action_taken",
        result_group().alias("badge"),
        time_ago("created_at", now).alias("time_ago"),
        *page_info(verdicts.count(), per_page),
    )


def summary_counts(verdicts: DataFrame) -> DataFrame:
    """Aggregate totals per result, with a zero-filled row for each standard result that does not occur."""
    normalized = verdicts.withColumn("result", coalesce("result", lit("UNKNOWN")))
    standard_results = verdicts.sparkSession.range(1).select(
        explode(lit(list(RESULTS))).alias("result")
    )
    by_result = union_all([normalized, standard_results]).groupBy("result")
    return by_result.agg(
        F.count("recon_id").alias("n_rows"),
        count_distinct("gtw_txn_id").alias("n_transactions"),
        count_if(is_rollback()).alias("n_rollbacks"),
        total("gateway_amount").alias("gateway_total"),
        try_divide(F.count("recon_id"), lit(verdicts.count())).alias("share"),
    )


def run_summary(jobs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each job with its duration, verdict and rollback counts, and latest verdict timestamp."""
    job_stats = verdicts.groupBy("job_id").agg(
        F.count("*").alias("n_rows"),
        count_if(is_rollback()).alias("n_rollbacks"),
        F.max("created_at").alias("last_verdict_at"),
    )
    jobs_with_duration = jobs.withColumn(
        "run_seconds", seconds_between("created_at", "completed_at")
    )
    return jobs_with_duration.join(job_stats, "job_id", "left").withColumns(
        zero_fill_exprs("n_rows", "n_rollbacks")
    )


def daily_match_rates(verdicts: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute daily counts and match rates per gateway from each transfer's first verdict, filling date gaps."""
    joined = headers.dropna(subset="created_at").join(
        first_verdicts(verdicts, "result", "action_taken"), "gtw_txn_id"
    )
    counts = {
        "n_verdicts": F.count("*"),
        "n_match": count_if(col("result") == "MATCH"),
        "n_rollbacks": count_if(is_rollback()),
    }
    daily = joined.groupBy("gateway_id", truncate_to_day("created_at").alias("day"))
    daily = daily.agg(*(count.alias(name) for name, count in counts.items()))

    by_gateway = Window.partitionBy("gateway_id")
    range_end = coalesce(
        date_sub(lead("day").over(by_gateway.orderBy("day")), 1), "day"
    )
    date_ranges = daily.withColumn("until", range_end)
    calendar = date_ranges.withColumn("transfer_day", explode(sequence("day", "until")))
    has_data = col("transfer_day") == col("day")
    filled = calendar.select(
        "gateway_id",
        "transfer_day",
        *(when(has_data, col(name)).otherwise(0).alias(name) for name in counts),
    )
    window_7d = by_gateway.orderBy("transfer_day").rowsBetween(-6, 0)
    return filled.withColumns(
        {
            "match_rate": try_divide("n_match", "n_verdicts"),
            "match_rate_7d": try_divide(
                F.sum("n_match").over(window_7d), F.sum("n_verdicts").over(window_7d)
            ),
        }
    )


def browse_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two pages of stored verdicts for each dashboard view."""
    return result_pages(
        Books(spark, data_dir).verdicts, VIEWS, range(1, 3), PERIOD_CLOSE
    )


def results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, share and total amount of stored verdicts per result type."""
    return summary_counts(Books(spark, data_dir).verdicts)


def job_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and output metrics of each reconciliation job."""
    books = Books(spark, data_dir)
    return run_summary(books.jobs, books.verdicts)


def verdict_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gateway's daily match rate, rollback count and rolling seven-day match rate."""
    books = Books(spark, data_dir)
    return daily_match_rates(books.verdicts, books.headers)


BROWSE_RESULTS_SQL = """
WITH listed AS (
    SELECT *, date_diff('second', created_at, TIMESTAMP '2025-12-01') AS age, row_number() OVER (
        PARTITION BY filter_name
        ORDER BY CASE filter_name WHEN 'recent' THEN created_at END DESC NULLS LAST, recon_id DESC
    ) - 1 AS n
    FROM (
        SELECT unnest(['all', 'recent']) AS filter_name, * FROM reconciliation
        UNION ALL SELECT 'out_of_order', * FROM reconciliation WHERE result = 'OUT_OF_ORDER'
        UNION ALL SELECT 'large', * FROM reconciliation WHERE result = 'LARGE_TRANSACTION'
    )
)
SELECT filter_name, (n // 10 + 1)::INT AS page_no, (n % 10 + 1)::INT AS line_no, recon_id, gtw_txn_id, gateway_status,
       result, action_taken,
       CASE WHEN result = 'MATCH' THEN 'match' WHEN result IN ('MISMATCH', 'AMOUNT_MISMATCH') THEN 'mismatch'
            WHEN result = 'OUT_OF_ORDER' THEN 'outoforder' WHEN result = 'LARGE_TRANSACTION' THEN 'large'
            ELSE 'missing' END AS badge,
       CASE WHEN age < 60 THEN age || 's ago' WHEN age < 3600 THEN (age // 60) || 'm ago'
            WHEN age < 86400 THEN (age // 3600) || 'h ago' ELSE (age // 86400) || 'd ago' END AS time_ago,
       (SELECT count(*) FROM reconciliation) AS total, page_no > 1 AS has_prev,
       page_no * 10 < (SELECT count(*) FROM reconciliation) AS has_next
FROM listed WHERE n < 20
"""

RESULTS_SUMMARY_SQL = f"""
SELECT result, count(recon_id) AS n_rows, count(DISTINCT gtw_txn_id) AS n_transactions,
       count(*) FILTER (action_taken = 'ROLLBACK') AS n_rollbacks,
       coalesce(sum(gateway_amount), 0)::DECIMAL(25,2) AS gateway_total,
       count(recon_id) / nullif((SELECT count(*) FROM reconciliation), 0) AS share
FROM (SELECT * REPLACE (coalesce(result, 'UNKNOWN') AS result) FROM reconciliation)
FULL JOIN (SELECT unnest({list(RESULTS)}) AS result) USING (result)
GROUP BY result
"""

JOB_STATUS_REPORT_SQL = """
SELECT j.*, date_diff('second', j.created_at, completed_at) AS run_seconds, count(recon_id) AS n_rows,
       count(*) FILTER (action_taken = 'ROLLBACK') AS n_rollbacks, max(r.created_at) AS last_verdict_at
FROM reconciliation_jobs j LEFT JOIN reconciliation r USING (job_id) GROUP BY ALL
"""

VERDICT_TREND_SQL = f"""
WITH {FIRST_VERDICTS_SQL},
judged AS (
    SELECT *, created_at::DATE AS transfer_day FROM gateway_txn JOIN first_verdicts USING (gtw_txn_id)
    WHERE created_at IS NOT NULL
),
calendar AS (
    SELECT gateway_id, unnest(generate_series(min(transfer_day), max(transfer_day), INTERVAL 1 DAY))::DATE AS on_day
    FROM judged GROUP BY gateway_id
),
daily AS (
    SELECT c.gateway_id, on_day AS transfer_day, count(gtw_txn_id) AS n_verdicts,
           count(*) FILTER (result = 'MATCH') AS n_match, count(*) FILTER (action_taken = 'ROLLBACK') AS n_rollbacks
    FROM calendar c LEFT JOIN judged j ON j.gateway_id = c.gateway_id AND j.transfer_day = on_day GROUP BY ALL
)
SELECT *, n_match / nullif(n_verdicts, 0) AS match_rate,
       sum(n_match) OVER recent / nullif(sum(n_verdicts) OVER recent, 0) AS match_rate_7d
FROM daily WINDOW recent AS (PARTITION BY gateway_id ORDER BY transfer_day ROWS 6 PRECEDING)
"""
