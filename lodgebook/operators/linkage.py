"""Record linkage: link places by shared listings, and listings by identical descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lodgebook.operators.components import connected_components
from lodgebook.operators.grouping import aggregate, join_groups
from lodgebook.sources.scratch import checkpoint

DESCRIPTION_COLUMNS = ["title", "type", "location"]
_PLACES_PER_STRIPE = 128


def _get_place_listing_pairs(history: DataFrame) -> DataFrame:
    return checkpoint(history.select("place_alias", "url").distinct())


def compute_place_overlaps(history: DataFrame) -> DataFrame:
    """Return each pair of places that share listings, with listing counts, Jaccard similarity and containment.

    This avoids both a self-join of listings and generating place pairs per listing. Listings are counted by their
    *set* of places, and pairs are generated once per distinct set; every such pair appears in the result. Large sets
    are split into stripes that separate tasks explode.
    """
    place_listings = _get_place_listing_pairs(history)
    shared_listings = aggregate(
        place_listings, ["url"], places="sort_array(collect_list(place_alias))"
    ).filter("size(places) > 1")
    stripes = (
        aggregate(shared_listings, ["places"], n_urls="count(*)")
        .selectExpr(
            "*",
            f"explode(sequence(1, size(places) - 1, {_PLACES_PER_STRIPE})) AS start",
        )
        .selectExpr("n_urls", "slice(places, start, size(places)) AS places")
        .hint("rebalance")
    )
    place_pairs = stripes.selectExpr(
        "*", f"posexplode(slice(places, 1, {_PLACES_PER_STRIPE})) AS (pos, place_a)"
    ).selectExpr(
        "n_urls", "place_a", "explode(slice(places, pos + 2, size(places))) AS place_b"
    )
    overlaps = aggregate(place_pairs, ["place_a", "place_b"], n_shared="sum(n_urls)")
    listing_counts = aggregate(place_listings, ["place_alias"], n="count(*)")
    for side in "ab":
        overlaps = join_groups(
            overlaps,
            listing_counts.toDF(f"place_{side}", f"n_{side}"),
            [f"place_{side}"],
        )
    return overlaps.selectExpr(
        "place_a",
        "place_b",
        "n_a",
        "n_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS jaccard",
        "n_shared / least(n_a, n_b) AS containment",
    )


def _with_connected_component(
    nodes: DataFrame, links: DataFrame, id_col: str, link_keys: Sequence[str]
) -> DataFrame:
    """Add a ``component`` ID shared by all nodes that are transitively connected by ``link_keys`` in ``links``.

    Each node gets an edge to the lowest node with the same key. This keeps the edge count linear in the number of
    nodes, whereas connecting all pairs would be quadratic.
    """
    hubs = aggregate(links, link_keys, dst=f"min({id_col})", n="count(*)").filter(
        "n > 1"
    )
    edges = (
        join_groups(links, hubs, link_keys)
        .selectExpr(f"{id_col} AS src", "dst")
        .filter("src != dst")
        .distinct()
    )
    labelled = nodes.join(
        connected_components(edges).toDF(id_col, "label"), id_col, "left"
    )
    return labelled.selectExpr(
        "* EXCEPT (label)", f"coalesce(label, {id_col}) AS component"
    )


def cluster_markets(history: DataFrame) -> DataFrame:
    """Cluster places transitively linked by shared listings; ``market`` is the lowest place alias in each cluster."""
    place_listings = _get_place_listing_pairs(history)
    # Attribute each listing to only one of its places to avoid double counting in market totals.
    primary_places = aggregate(
        place_listings, ["url"], place_alias="min(place_alias)"
    ).selectExpr("place_alias", "1 AS n")
    places = aggregate(
        primary_places.union(place_listings.selectExpr("place_alias", "0")),
        ["place_alias"],
        n="sum(n)",
    )
    members = checkpoint(
        _with_connected_component(places, place_listings, "place_alias", ["url"])
    )
    totals = aggregate(
        members,
        ["component"],
        market="min(place_alias)",
        n_places="count(*)",
        n_listings="sum(n)",
    )
    return join_groups(members, totals, ["component"]).select(
        "place_alias", "market", "n_places", "n_listings"
    )


def group_relistings(history: DataFrame) -> DataFrame:
    """Group URLs transitively linked by identical descriptions; ``group_url`` is the lowest URL in each group."""
    descriptions = checkpoint(history.select("url", *DESCRIPTION_COLUMNS).distinct())
    links = descriptions.filter(
        " AND ".join(f"{name} != ''" for name in DESCRIPTION_COLUMNS)
    )
    members = checkpoint(
        _with_connected_component(
            descriptions.select("url").distinct(), links, "url", DESCRIPTION_COLUMNS
        )
    )
    totals = aggregate(members, ["component"], group_url="min(url)", n_urls="count(*)")
    return join_groups(members, totals, ["component"]).select(
        "url", "group_url", "n_urls"
    )
