"""Reconcile payment gateway callbacks with a double-entry ledger on Apache Spark.

Terminology: a *header* is a transfer's row in ``gateway_txn``, a *leg* is a row of the ledger
``transaction_log``, a *callback* is a row of ``gateway_logs``, a *verdict* is a row of ``reconciliation`` and a
*transaction* is identified by a ``gtw_txn_id``. These tables are collectively called the *books*.
"""
