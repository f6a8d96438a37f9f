"""Rewriting actions that cannot occur on their page.

The producer overwrites impossible actions before it emits an event; the
same rules clean a stored table after the fact.  Values are compared
exactly, so unknown pages and actions are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pages, actions that cannot occur there, the action they become).
# On order_confirmation every action other than page_view becomes page_view.
REPAIR_RULES = [
    (["homepage", "category_page"], ["add_to_cart", "remove_from_cart", "begin_checkout", "purchase"], "click"),
    (["product_page"], ["begin_checkout", "purchase"], "add_to_cart"),
    (["checkout_page", "payment_page"], ["add_to_cart"], "click"),
]
CONFIRMATION_PAGE = "order_confirmation"


def repaired_action(page: Column | str = "page", action: Column | str = "action") -> Column:
    """The action after repair; equal to the input when nothing applies."""
    p = F.col(page) if isinstance(page, str) else page
    a = F.col(action) if isinstance(action, str) else action
    expr = None
    for pages, bad, becomes in REPAIR_RULES:
        cond = p.isin(pages) & a.isin(bad)
        expr = F.when(cond, F.lit(becomes)) if expr is None else expr.when(cond, F.lit(becomes))
    expr = expr.when((p == F.lit(CONFIRMATION_PAGE)) & (a != F.lit("page_view")), F.lit("page_view"))
    return expr.otherwise(a)


def is_impossible(page: Column | str = "page", action: Column | str = "action") -> Column:
    """True when repair would rewrite the action."""
    a = F.col(action) if isinstance(action, str) else action
    return F.coalesce(repaired_action(page, action) != a, F.lit(False))
