"""Exact k-nearest-neighbor search over listings of the same place and type, without a full self-join.

Similarity is ranked by room counts, then by facilities. Listings with identical rooms and flags are grouped into
*profiles*, and profiles with identical rooms into *layouts*. Each layout searches only as many of its nearest layouts
as it needs to cover enough listings. Those listings are hashed into buckets (*tiles*), and each profile keeps only its
top matches per tile. Nearest layouts are found the same way, so neither level materializes all pairs as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgebook.functions.facilities import pack_flags
from lodgebook.operators.grouping import aggregate, top_n_per_group, join_groups
from lodgebook.operators.history import get_flag_columns, get_latest_with_flags
from lodgebook.sources.scratch import stage

_MARKET_KEY = ["place_alias", "type"]
_LAYOUT_KEY = [*_MARKET_KEY, "rooms"]
_PROFILE_KEY = [*_LAYOUT_KEY, "flags"]
_ROOM_COUNT_COLUMNS = ("bedrooms", "beds", "baths")
_TILE_SIZE = 256


def _find_candidate_layouts(layouts: DataFrame, n_neighbors: int) -> DataFrame:
    """Pair each layout with the ``n_neighbors`` nearest ``other`` layouts per bucket of its market, including ties."""
    bucket_counts = aggregate(
        layouts, _MARKET_KEY, n_bundles=f"ceil(count(*) / {_TILE_SIZE})"
    )
    bucketed = join_groups(layouts, bucket_counts, _MARKET_KEY).selectExpr(
        "*", "pmod(xxhash64(rooms), n_bundles) AS bundle"
    )
    buckets = aggregate(
        bucketed,
        [*_MARKET_KEY, "bundle"],
        members="collect_list(struct(rooms AS other, n, n_tiles))",
    )
    distance = " + ".join(
        f"abs(rooms.{name} - member.other.{name})" for name in _ROOM_COUNT_COLUMNS
    )
    sorted_members = f"sort_array(transform(members, member -> struct({distance} AS room_distance, member AS member)))"
    max_distance = f"near[least({n_neighbors}, size(near)) - 1].room_distance"
    return (
        bucketed.selectExpr(
            *_LAYOUT_KEY, "explode(sequence(0, n_bundles - 1)) AS bundle"
        )
        .transform(join_groups, buckets, [*_MARKET_KEY, "bundle"])
        .selectExpr(*_LAYOUT_KEY, f"{sorted_members} AS near")
        .selectExpr(
            *_LAYOUT_KEY,
            f"inline(filter(near, each -> each.room_distance <= {max_distance}))",
        )
        .select(*_LAYOUT_KEY, "room_distance", "member.*")
    )


def _find_nearest_layouts(layouts: DataFrame, n_neighbors: int) -> DataFrame:
    """For each layout, return one row per ``tile`` of the ``other`` layouts that must be searched."""
    window_spec = f"PARTITION BY {', '.join(_LAYOUT_KEY)} ORDER BY room_distance"
    n_nearer = (
        f"sum(n) OVER ({window_spec}) - sum(n) OVER ({window_spec} RANGE CURRENT ROW)"
    )
    return (
        _find_candidate_layouts(layouts, n_neighbors)
        .selectExpr("*", f"{n_nearer} AS n_nearer")
        .filter(f"n_nearer < {n_neighbors}")
        .selectExpr(
            *_LAYOUT_KEY,
            "other",
            "room_distance",
            "explode(sequence(0, n_tiles - 1)) AS tile",
        )
    )


def find_comparable_listings(history: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` comparables per priced listing, ranked by room distance, then flag distance, then url."""
    rooms = ", ".join(f"coalesce({name}, 1) AS {name}" for name in _ROOM_COUNT_COLUMNS)
    bit_sets = list(pack_flags(get_flag_columns(history)))
    listings = stage(
        get_latest_with_flags(
            history, ["place_alias", "url"], ["type", "price", *_ROOM_COUNT_COLUMNS]
        )
        .filter("type IS NOT NULL AND price > 0")
        .selectExpr(
            *_MARKET_KEY,
            "url",
            "price",
            f"struct({rooms}) AS rooms",
            f"struct({', '.join(bit_sets)}) AS flags",
        )
    )

    # Keep k + 1 throughout, because a listing can appear in its own profile's top matches.
    candidates = stage(top_n_per_group(listings, _PROFILE_KEY, "url", k + 1, "turn"))
    layouts = aggregate(
        candidates, _LAYOUT_KEY, n="count(*)", n_tiles=f"ceil(count(*) / {_TILE_SIZE})"
    )
    bucketed = join_groups(candidates, layouts, _LAYOUT_KEY).selectExpr(
        "*", "pmod(xxhash64(url), n_tiles) AS tile"
    )
    tiles = aggregate(
        bucketed,
        [*_LAYOUT_KEY, "tile"],
        members="collect_list(struct(flags, url, price))",
    )

    hamming_distance = " + ".join(
        f"bit_count(flags.{name} ^ member.flags.{name})" for name in bit_sets
    )
    match_struct = f"struct(room_distance, {hamming_distance} AS flag_distance, member.url AS url, member.price AS price)"
    tile_matches = (
        candidates.filter("turn = 1")
        .join(_find_nearest_layouts(layouts, k + 1).hint("rebalance"), _LAYOUT_KEY)
        .transform(
            join_groups,
            tiles.withColumnRenamed("rooms", "other"),
            [*_MARKET_KEY, "other", "tile"],
        )
        .selectExpr(
            *_PROFILE_KEY,
            f"explode(slice(sort_array(transform(members, member -> {match_struct})), 1, {k + 1})) AS c",
        )
    )
    top_matches = aggregate(
        top_n_per_group(tile_matches, _PROFILE_KEY, "c", k + 1, "turn"),
        _PROFILE_KEY,
        best="sort_array(collect_list(c))",
    )
    return (
        join_groups(listings, top_matches, _PROFILE_KEY)
        .selectExpr(
            "place_alias",
            "url",
            "price",
            f"posexplode(slice(filter(best, c -> c.url != url), 1, {k}))",
        )
        .selectExpr(
            "place_alias",
            "url",
            "pos + 1 AS comp_rank",
            "col.url AS comp_url",
            "col.room_distance",
            "col.flag_distance",
            "price",
            "col.price AS comp_price",
        )
    )
