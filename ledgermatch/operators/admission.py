"""Sufficient-funds checks for transfer requests.

Each rule takes a ``checks`` DataFrame with the columns ``request_id``, ``sender_account_id``, ``receiver_account_id``,
``amount``, ``sender_balance`` (before any request) and ``moves`` (whether the request transfers money if funded).
It returns the ``request_id`` of each request with insufficient funds.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    stack,
    when,
)

from ledgermatch.functions.columns import is_true, or_zero
from ledgermatch.functions.money import total
from ledgermatch.operators.joins import skew_safe_join, union_all
from ledgermatch.operators.ordering import (
    SLICE_COL,
    count_slices,
    repartition_by_slice,
    running_sum,
    slice_by,
    with_running_aggregates,
)
from ledgermatch.sources.scratch import materialize
from ledgermatch.workers import distribute_library

_BLOCK_ROWS = 4096
# Far above any real balance. Clamping to it keeps balances derived from incorrect provisional statuses within 64 bits.
_MAX_CENTS = 4 * 10**18


def find_at_risk_senders(checks: DataFrame) -> DataFrame:
    """Return senders that may have insufficient funds. All others are funded in any order and need no sorting."""
    max_required = total(where=col("moves")) + F.max(
        when(col("moves"), 0).otherwise(col("amount"))
    )
    required_funds = checks.groupBy("sender_account_id", "sender_balance").agg(
        max_required.alias("need")
    )
    return required_funds.filter(col("need") > col("sender_balance")).drop("need")


def unfunded_at_opening(checks: DataFrame) -> DataFrame:
    """Apply the bulk rule: the opening balance must cover a request plus its sender's earlier money-moving requests.

    Money received in the same batch is ignored, so senders are independent and a single pass is enough.
    """
    at_risk_checks = skew_safe_join(
        checks,
        find_at_risk_senders(checks).drop("sender_balance"),
        "sender_account_id",
        "left_semi",
    )
    running_totals = with_running_aggregates(
        at_risk_checks.drop("receiver_account_id"),
        ["sender_account_id"],
        ["request_id"],
        claimed=running_sum(when(col("moves"), col("amount")), include_current=False),
    )
    return materialize(
        running_totals.filter("claimed + amount > sender_balance").select("request_id")
    )


def unfunded_in_turn(checks: DataFrame) -> DataFrame:
    """Apply the live rule: each request is checked in order against the balance after all earlier transfers.

    Uses fixed-point iteration, starting with every request provisionally funded. Each pass replays slices in parallel,
    deriving their opening balances from the provisional statuses in other slices, and corrects their own statuses.
    A status depends only on earlier ones, so everything before the earliest correction is final, and a pass without
    corrections has converged.

    Passes alternate between two partitionings. Slicing by time resolves payment chains across accounts, and slicing
    by account resolves an account's full history. Typical workloads converge in a few passes. The worst case, a hot
    account that repeatedly runs out of funds, is sequential: each cycle of passes finalizes only one time slice.
    """
    distribute_library(checks.sparkSession)
    at_risk_accounts = materialize(
        find_at_risk_senders(checks).toDF("account", "balance")
    )
    payments = checks
    for role, account_col in (
        ("payer", "sender_account_id"),
        ("payee", "receiver_account_id"),
    ):
        payments = payments.join(
            at_risk_accounts.selectExpr(
                f"account AS {account_col}", f"account AS {role}"
            ),
            account_col,
            "left",
        )
    payments = payments.filter("payer IS NOT NULL OR moves AND payee IS NOT NULL")
    time_slices = slice_by(
        payments.select("request_id", "payer", "payee", "amount", "moves"),
        ["request_id"],
    )
    max_id_by_slice = dict(
        time_slices.groupBy(SLICE_COL).agg(F.max("request_id")).collect()
    )
    get_account_slices = cache(lambda: _slice_by_account(time_slices))

    unfunded = checks.select("request_id").limit(0)
    is_pending = lit(True)
    active_accounts = at_risk_accounts
    for is_time_pass in cycle((True, False, False)):
        provisional = (
            time_slices
            if is_time_pass
            else get_account_slices().join(active_accounts, "account", "left_semi")
        ).join(unfunded.withColumn("unfunded", lit(True)), "request_id", "left")
        replay_input = _with_opening_balances(
            provisional,
            at_risk_accounts if is_time_pass else active_accounts,
            is_pending,
        )
        partitioned = repartition_by_slice(
            replay_input,
            count_slices(time_slices if is_time_pass else get_account_slices()),
        )
        partitioned = partitioned.sortWithinPartitions(SLICE_COL, "request_id", "payee")
        corrections = materialize(
            partitioned.mapInArrow(
                _replay_payments,
                f"{SLICE_COL} int, request_id bigint, unfunded boolean",
            )
        )
        first_slice, first_id = corrections.agg(
            F.min(SLICE_COL), F.min("request_id")
        ).first()
        if first_id is None:
            return unfunded
        unchanged = unfunded.join(corrections, "request_id", "left_anti")
        unfunded = materialize(
            unchanged.union(corrections.filter("unfunded").select("request_id"))
        )
        last_finalized_id = max_id_by_slice[first_slice] if is_time_pass else first_id
        if last_finalized_id == max(max_id_by_slice.values()):
            return unfunded
        is_pending = col("request_id") > last_finalized_id
        affected_accounts = time_slices.join(
            corrections, "request_id", "left_semi"
        ).select(explode(array("payer", "payee")))
        active_accounts = at_risk_accounts.join(
            affected_accounts.toDF("account").distinct(), "account", "left_semi"
        )


def _slice_by_account(payments: DataFrame) -> DataFrame:
    """Split each payment into a payer row and a payee row, range-partitioned by ``account`` and ``request_id``."""
    party_cols = expr(
        "stack(2, payer, bigint(NULL), bigint(NULL), payee) AS (payer, payee)"
    )
    entries = payments.select("request_id", party_cols, "amount", "moves")
    entries = entries.withColumn("account", coalesce("payer", "payee")).dropna(
        subset="account"
    )
    return slice_by(entries, ["account", "request_id"])


def _with_opening_balances(
    payments: DataFrame, accounts: DataFrame, is_pending: Column
) -> DataFrame:
    """Return pending payments in cents, plus an opening balance row (null ``request_id``) per slice and account.

    The opening balance includes finalized payments and provisionally funded payments from earlier slices.
    """
    is_unfunded = is_true("unfunded")
    transferred = when(col("moves") & ~is_unfunded, col("amount"))
    delta_cols = stack(lit(2), "payer", -transferred, "payee", transferred).alias(
        "account", "moved"
    )
    entries = payments.select(
        when(is_pending, col(SLICE_COL)).alias(SLICE_COL), delta_cols
    ).dropna(subset="account")
    slice_totals = (
        entries.groupBy("account", SLICE_COL)
        .agg(F.sum("moved").alias("moved"))
        .join(accounts, "account")
    )
    preceding_window = (
        Window.partitionBy("account")
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    balance = col("balance") + or_zero(F.sum("moved").over(preceding_window))
    opening_balances = slice_totals.select(
        SLICE_COL, col("account").alias("payee"), balance.alias("amount")
    ).dropna(subset=SLICE_COL)
    pending_payments = payments.filter(
        is_pending & (col("payer").isNotNull() | ~is_unfunded)
    )
    cents = greatest(
        least(col("amount") * 100, lit(_MAX_CENTS)), lit(-_MAX_CENTS)
    ).cast("bigint")
    return union_all([pending_payments, opening_balances]).select(
        SLICE_COL,
        "request_id",
        "payer",
        "payee",
        cents.alias("cents"),
        "moves",
        is_unfunded.alias("unfunded"),
    )


def _replay_payments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay sorted payments and yield those whose status changes. Only one slice's balances are kept in memory."""
    balance_blocks = []
    for block in _iter_blocks(batches):
        if block["request_id"].null_count:
            balance_blocks.append(block.select(["payee", "cents"]))
            continue
        if balance_blocks:
            account_ids, balances = (
                column.to_numpy()
                for column in pa.Table.from_batches(balance_blocks).columns
            )
            balances, balance_blocks = (
                np.append(balances, 0),
                [],
            )  # The last element is a sentinel for accounts outside the slice.
        payer_idx, payee_idx = (
            np.where(
                block[role].is_null(),
                -1,
                np.searchsorted(account_ids, block[role].fill_null(0)),
            )
            for role in ("payer", "payee")
        )
        is_unfunded = _settle_payments(
            balances,
            payer_idx,
            payee_idx,
            np.asarray(block["cents"]),
            np.asarray(block["moves"]),
        )
        statuses = block.select([SLICE_COL, "request_id"]).append_column(
            "unfunded", pa.array(is_unfunded)
        )
        yield statuses.filter(is_unfunded != np.asarray(block["unfunded"]))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks of at most ``_BLOCK_ROWS`` rows, each containing only opening balances or only payments."""
    for batch in batches:
        boundaries = (
            np.flatnonzero(np.diff(np.asarray(batch["request_id"].is_null()))) + 1
        )
        starts = np.union1d(boundaries, np.arange(0, len(batch), _BLOCK_ROWS)).tolist()
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _settle_payments(
    balances: np.ndarray,
    payer_idx: np.ndarray,
    payee_idx: np.ndarray,
    cents: np.ndarray,
    moves_funds: np.ndarray,
) -> np.ndarray:
    """Apply a block's funded payments to ``balances`` in place and return a mask of the unfunded ones.

    Vectorized prefix sums clear each payment that is covered even if all earlier debits succeed and all at-risk
    credits fail. Only the remaining at-risk payments are evaluated sequentially.
    """
    amounts = cents * moves_funds
    account_idx = np.column_stack([payer_idx, payee_idx]).ravel()
    order = np.argsort(account_idx, kind="stable")
    debit_pos = np.argsort(order)[::2]
    group_start = np.searchsorted(account_idx[order], payer_idx)

    def compute_margins(paid: np.ndarray, received: np.ndarray) -> np.ndarray:
        deltas = np.column_stack([-paid, received]).ravel()[order]
        prefix_sums = np.cumsum(deltas) - deltas
        return (
            balances[payer_idx]
            + prefix_sums[debit_pos]
            - prefix_sums[group_start]
            - cents
        )

    at_risk = np.zeros(len(cents), bool)
    while (
        newly_at_risk := (payer_idx >= 0)
        & ~at_risk
        & (compute_margins(amounts, amounts * ~at_risk) < 0)
    ).any():
        at_risk |= newly_at_risk
    is_unfunded = np.zeros(len(cents), bool)
    adjustments = defaultdict(int)
    cleared_amounts = amounts * ~at_risk
    payments = np.column_stack(
        [
            np.arange(len(cents)),
            payer_idx,
            payee_idx,
            amounts,
            compute_margins(cleared_amounts, cleared_amounts),
        ]
    )
    for position, source, target, amount, margin in payments[at_risk].tolist():
        if margin + adjustments[source] < 0:
            is_unfunded[position] = True
        else:
            adjustments[source] -= amount
            adjustments[target] += amount
    np.add.at(balances, account_idx, np.outer(amounts * ~is_unfunded, [-1, 1]).ravel())
    balances[account_idx] = balances[account_idx].clip(-_MAX_CENTS, _MAX_CENTS)
    return is_unfunded
