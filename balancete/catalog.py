"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "plans.invoices.loading",
    "plans.invoices.questions",
    "plans.invoices.billing",
    "plans.invoices.audit",
    "plans.invoices.partners",
    "plans.invoices.products",
    "plans.vouchers.workbooks",
    "plans.vouchers.roster",
    "plans.expenses.documents",
    "plans.expenses.intake",
    "plans.expenses.validation",
    "plans.expenses.register",
    "plans.expenses.receipts",
    "plans.expenses.audit",
    "plans.completions",
    "plans.adhoc",
    "plans.live",
    "streaming.invoice_archives",
    "streaming.daily_revenue",
    "streaming.header_items",
    "streaming.intake",
    "streaming.register_changes",
    "streaming.upload_traffic",
)


def jobs() -> dict[str, Job]:
    """Return the public functions in `JOB_MODULES` that take a `spark` parameter, keyed by name."""
    jobs_by_name = {}
    for module in (import_module(f"balancete.{name}") for name in JOB_MODULES):
        for name, member in vars(module).items():
            is_local = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_local
                and name[0] != "_"
                and "spark" in inspect.signature(member).parameters
            ):
                jobs_by_name[name] = member
    return jobs_by_name
