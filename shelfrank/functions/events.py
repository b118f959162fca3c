"""Shop event types, their implicit feedback weights and related column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The weight of each event type, in funnel order.
EVENT_WEIGHTS = {"view": 1, "addtocart": 2, "transaction": 3}
# The funnel count column for each event type.
FUNNEL_COLUMNS = {"view": "views", "addtocart": "carts", "transaction": "transactions"}
PURCHASE = "transaction"


def is_known_event(event: Column) -> Column:
    """Check whether the value is a known event type (case- and whitespace-sensitive)."""
    return event.isin(*EVENT_WEIGHTS)


def event_weight(event: Column) -> Column:
    """Return the weight of an event, or null for an unknown type."""
    return F.coalesce(
        *(F.when(event == name, weight) for name, weight in EVENT_WEIGHTS.items())
    )


def funnel_count_aggregates(event: Column) -> list[Column]:
    """Return the aggregate expressions for ``views``, ``carts`` and ``transactions``."""
    return [
        F.count_if(event == name).alias(column)
        for name, column in FUNNEL_COLUMNS.items()
    ]
