"""ledgerlens: Spark analytics over a multi-branch pharmacy's sale and purchase registers.

The package turns landed register uploads into current, month-partitioned ledgers and answers the
questions a shop owner asks of them (demand, stock, margins, purchase checks, suppliers, staff,
customers, reorder planning, pay inputs, payments received) as lazy DataFrame plans.

Layout:
    sources/    readers of the raw tables and the ledger view (ingest rules)
    functions/  column expressions shared by many plans (branch, staff key, rounding, ...)
    operators/  reusable multi-step operators (largest remainder, running balance, islands, ...)
    plans/      one module per business area; every public query is ``fn(spark, data_dir, **params)``
    streaming/  Structured Streaming versions of the feeds that arrive continuously
"""

from ledgerlens.session import get_session

__all__ = ["get_session"]
