"""First production stage: build and write the interactions table from the raw sources."""

from __future__ import annotations

import logging

from shelfrank.operators.sizing import small_tasks
from shelfrank.preparation.events import consolidate
from shelfrank.preparation.interactions import (
    build_interactions,
    aggregate_pair_totals,
    join_pair_prices,
)
from shelfrank.preparation.prices import get_latest_valid_prices
from shelfrank.quality.contracts import (
    CONSOLIDATED_EVENTS_CONTRACT,
    INTERACTIONS_CONTRACT,
    RAW_EVENTS_CONTRACT,
)
from shelfrank.sources.shop import ShopSource
from shelfrank.sources.store import Replace, TableStore

logger = logging.getLogger(__name__)


def snapshot_events(
    shop: ShopSource,
    location: str,
    force: bool = False,
    strict: bool = False,
    sources: dict[str, str] | None = None,
) -> TableStore:
    """Write the consolidated ``events`` and a ``quarantine`` table of invalid rows with reasons.

    A complete snapshot of the same source files is reused unless `force` is set. With `strict`,
    any invalid row raises an error and nothing is written. Pass precomputed source fingerprints
    as `sources` to avoid recomputing them.
    """
    store = TableStore(shop.spark, location)
    sources = sources or shop.fingerprints()
    raw_events = RAW_EVENTS_CONTRACT.enforce(shop.events()) if strict else shop.events()
    if store.was_made_from(sources) and not force:
        logger.info("Reusing the event snapshot at %s", location)
        return store

    events = consolidate(raw_events, get_latest_valid_prices(shop.properties()))
    # Sort by item so runs of repeated prices compress well, both here and in later shuffles.
    sorted_events = CONSOLIDATED_EVENTS_CONTRACT.guard(events).sortWithinPartitions(
        "item_id", "user_id"
    )
    with small_tasks(raw_events):
        store.publish(
            {"made_from": sources},
            events=Replace(sorted_events),
            quarantine=Replace(RAW_EVENTS_CONTRACT.quarantined(raw_events)),
        )
    logger.info(
        "Consolidated %d events and quarantined %d",
        store.rows_written("events"),
        store.rows_written("quarantine"),
    )
    return store


def preprocess(
    shop: ShopSource,
    location: str,
    snapshot_location: str | None = None,
    force: bool = False,
    strict: bool = False,
    sources: dict[str, str] | None = None,
) -> TableStore:
    """Build, validate and write the ``interactions`` table, overwriting any previous version.

    If `snapshot_location` is set, interactions are built from the consolidated event snapshot,
    which is created or reused there. Otherwise they are built directly from the sources, which
    produces the same rows without writing an event-level table.
    """
    sources = shop.fingerprints() if sources is None else sources
    if snapshot_location:
        snapshot = snapshot_events(shop, snapshot_location, force, strict, sources)
        unsorted_interactions = build_interactions(snapshot.read("events"))
        interactions = unsorted_interactions.sortWithinPartitions("item_id", "user_id")
    else:
        raw_events = (
            RAW_EVENTS_CONTRACT.enforce(shop.events()) if strict else shop.events()
        )
        interactions = join_pair_prices(
            aggregate_pair_totals(raw_events),
            get_latest_valid_prices(shop.properties()),
        )
    store = TableStore(shop.spark, location).publish(
        {"made_from": sources},
        interactions=Replace(INTERACTIONS_CONTRACT.guard(interactions)),
    )
    logger.info(
        "Stored %d interactions at %s", store.rows_written("interactions"), location
    )
    return store
