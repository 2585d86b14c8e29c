"""Detect changes to the site's markup and find replacement CSS classes for broken selectors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from lodgebook.config import SITE, Selector, Site
from lodgebook.functions.markup import Markup
from lodgebook.functions.text import literal, literal_array
from lodgebook.operators.grouping import (
    aggregate,
    top_n_per_group,
    join_groups,
    alias_expressions,
)
from lodgebook.operators.pages import (
    explode_cards,
    map_pages,
    extract_elements,
    parse_search_results,
    deduplicate_pages,
)
from lodgebook.schemas import CARD_TEXT_COLUMNS, LONG, TEXT, build_schema
from lodgebook.sources.scratch import checkpoint

# Thresholds for a replacement class: similarity to the old class, and the fraction of its elements on pages with both.
MIN_SIMILARITY = 0.6
MAX_COOCCURRENCE_WITH_OLD = 0.1

# An element's features are the tags at these offsets from its start tag and its end, plus the shape of its text.
_AROUND_START = (-2, -1, 1, 2, 3)
_AROUND_END = (-1, 1, 2)
_N_FEATURES = len(_AROUND_START) + len(_AROUND_END) + 1
_CANDIDATE_KEY = ["pattern", "class_name"]


def _select_dated_html(pages: DataFrame) -> DataFrame:
    return pages.filter("html IS NOT NULL").selectExpr(
        "page_id", "CAST(fetched_at AS DATE) AS fetch_day", "html"
    )


def count_missing_fields(pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Count the cards missing each field per day. For the field ``card``, count the pages with no cards."""
    missing_counts = {
        name: f"size(cards) - size(array_compact(cards.{name}))"
        for name in CARD_TEXT_COLUMNS
    }
    parsed_pages = parse_search_results(_select_dated_html(pages), site)
    daily_counts = aggregate(
        parsed_pages.selectExpr(
            "page_id",
            "fetch_day",
            "size(cards) AS n_cards",
            *alias_expressions(missing_counts),
        ).distinct(),
        ["fetch_day"],
        n_pages="count(*)",
        n_cardless="count_if(n_cards = 0)",
        **{name: f"sum({name})" for name in ("n_cards", *missing_counts)},
    )
    stack_rows = [
        "'card', n_pages, n_cardless",
        *(f"'{name}', n_cards, {name}" for name in missing_counts),
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (field, n_checked, n_missing)"
    return daily_counts.selectExpr("fetch_day", unpivot_expr).selectExpr(
        "*", "try_divide(n_missing, n_checked) AS missing_share"
    )


def _count_elements_per_page(
    markup: Markup, elements: np.ndarray, **columns: pa.Array
) -> pa.Array:
    """Group each page's elements by ``columns`` and return the groups with their element count ``n``."""
    element_table = pa.table(
        {"page": markup.pages[1].searchsorted(elements), "element": elements, **columns}
    )
    groups = element_table.group_by(["page", *columns], use_threads=False).aggregate(
        [("element", "min"), ([], "count_all")]
    )
    groups = groups.sort_by("element_min").rename_columns({"count_all": "n"})
    output_columns = {name: groups[name].combine_chunks() for name in (*columns, "n")}
    return markup.per_page(groups["element_min"].to_numpy(), output_columns)


def compute_class_stats(pages: DataFrame) -> DataFrame:
    """Compute the element count, page count, and first and last seen dates for each tag and class."""

    def count_classes(markup: Markup) -> list[pa.Array]:
        elements, classes = markup.classes()
        return [
            _count_elements_per_page(
                markup, elements, tag=markup.names(elements), class_name=classes
            )
        ]

    entry_schema = build_schema({"tag": TEXT, "class_name": TEXT, "n": LONG})
    page_counts = deduplicate_pages(
        map_pages(
            _select_dated_html(pages),
            count_classes,
            {"classes": ArrayType(entry_schema)},
        )
    )
    return aggregate(
        page_counts.selectExpr("fetch_day", "inline(classes)"),
        ["tag", "class_name"],
        n_elements="sum(n)",
        n_pages="count(*)",
        first_day="min(fetch_day)",
        last_day="max(fetch_day)",
    )


def _extract_features(markup: Markup, elements: np.ndarray) -> pa.Array:
    """Return each element's space-separated features. They exclude class names, so renames do not affect them."""
    end_positions = markup.ends[elements]
    neighbour_positions = [
        *(elements + offset for offset in _AROUND_START),
        *(end_positions + offset for offset in _AROUND_END),
    ]
    # Normalise the text before the second inner tag to "a" for words and "0" for numbers: "4 guests" has shape "0a".
    leading_text = markup.text_between(
        elements, np.minimum(end_positions, elements + 2)
    ).dictionary_encode()
    text_shapes = pc.replace_substring_regex(
        leading_text.dictionary, r"[0-9][0-9.,]*", "0"
    )
    text_shapes = pc.replace_substring_regex(text_shapes, r"[\pL\pM\s'.-]+", "a").take(
        leading_text.indices
    )
    return pc.binary_join_element_wise(
        *map(markup.names, neighbour_positions), text_shapes, " "
    )


def _count_features(
    pages: DataFrame, fields_by_selector: Mapping[Selector, list[str]]
) -> DataFrame:
    """Count feature occurrences per class for the tag of each selector (``pattern``).

    Counts are split by ``is_lost``, which is true for pages where the selector matches nothing.
    """

    def count_page_features(markup: Markup) -> list[pa.Array]:
        elements, classes = markup.classes()
        group_columns = {
            "tag": markup.names(elements),
            "class_name": classes,
            "traits": _extract_features(markup, elements),
        }
        return [
            _count_elements_per_page(markup, elements, **group_columns),
            *map(markup.count, fields_by_selector),
        ]

    entry_schema = build_schema(
        {"tag": TEXT, "class_name": TEXT, "traits": TEXT, "n": LONG}
    )
    match_count_types = {
        f"n_matches_{pos}": LONG for pos in range(len(fields_by_selector))
    }
    page_counts = deduplicate_pages(
        map_pages(
            _select_dated_html(pages),
            count_page_features,
            {"classes": ArrayType(entry_schema), **match_count_types},
        )
    )
    unmatched_conditions = ", ".join(f"{name} = 0" for name in match_count_types)
    selector_structs = ", ".join(
        f"struct({pos}, {literal(selector.tag)}, {literal_array(selector.classes)}, {literal_array(fields)}, lost[{pos}])"
        for pos, (selector, fields) in enumerate(fields_by_selector.items())
    )
    feature_counts = aggregate(
        page_counts.selectExpr(
            "fetch_day", f"array({unmatched_conditions}) AS lost", "inline(classes)"
        ),
        ["lost", "tag", "class_name", "traits"],
        n="sum(n)",
        first_day="min(fetch_day)",
    )
    return (
        feature_counts.selectExpr(
            "*",
            f"inline(array({selector_structs})) AS (pattern, pattern_tag, classes, fields, is_lost)",
        )
        .filter("tag = pattern_tag")
        .selectExpr(
            "* EXCEPT (lost, traits)", "posexplode(split(traits, ' ')) AS (slot, trait)"
        )
    )


def _compute_feature_frequencies(
    feature_counts: DataFrame, group_keys: list[str], output_column: str
) -> DataFrame:
    """Compute the fraction of each group's elements that have each feature value."""
    totals = aggregate(feature_counts.filter("slot = 0"), group_keys, total="sum(n)")
    counts = aggregate(feature_counts, [*group_keys, "slot", "trait"], n="sum(n)")
    return join_groups(counts, totals, group_keys).selectExpr(
        *group_keys, "slot", "trait", f"n / total AS {output_column}"
    )


def find_replacements(pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Find the new ``class_name`` for each selector whose class was renamed. Return at most one row per ``field``.

    ``pages`` must include pages from before the change. A candidate is a class on the same tag that appears almost
    exclusively on pages where the selector matches nothing. Its ``similarity`` is the mean overlap between its
    feature distributions and those of the old class. The candidate and the old class must be mutual best matches.
    """
    fields_by_selector: dict[Selector, list[str]] = {}
    for field, selector in site.selectors.items():
        if selector.classes:
            fields_by_selector.setdefault(
                Selector(selector.tag, selector.classes), []
            ).append(field)
    feature_counts = checkpoint(_count_features(pages, fields_by_selector))
    other_class_counts = feature_counts.filter(
        ~feature_counts.class_name.isin(
            [name for selector in fields_by_selector for name in selector.classes]
        )
    )
    candidates = aggregate(
        other_class_counts.filter("slot = 0"),
        [*_CANDIDATE_KEY, "tag", "fields"],
        n_elements="sum(n) FILTER (WHERE is_lost)",
        first_day="min(first_day) FILTER (WHERE is_lost)",
        n_anywhere="sum(n)",
    ).filter(f"n_elements >= (1 - {MAX_COOCCURRENCE_WITH_OLD}) * n_anywhere")

    old_frequencies = _compute_feature_frequencies(
        feature_counts.filter("array_contains(classes, class_name)"),
        ["pattern"],
        "old_share",
    )
    new_frequencies = _compute_feature_frequencies(
        other_class_counts.filter("is_lost"), _CANDIDATE_KEY, "new_share"
    )
    overlap_expr = f"sum(least(old_share, new_share)) / {_N_FEATURES}"
    similarities = aggregate(
        join_groups(new_frequencies, old_frequencies, ["pattern", "slot", "trait"]),
        _CANDIDATE_KEY,
        similarity=overlap_expr,
    )
    scored_candidates = candidates.join(
        similarities.filter(f"similarity >= {MIN_SIMILARITY}"), _CANDIDATE_KEY
    )

    best_matches = top_n_per_group(
        scored_candidates,
        ["tag", "class_name"],
        "similarity DESC, pattern",
        1,
        "pattern_rank",
    )
    # When similarities are close, prefer the more frequent class: it covers all the elements rather than a subset.
    best_matches = top_n_per_group(
        best_matches,
        ["pattern"],
        "similarity + ln(n_elements) / 20 DESC, class_name",
        1,
        "class_rank",
    )
    return best_matches.selectExpr(
        "explode(fields) AS field",
        "tag",
        "class_name",
        "similarity",
        "n_elements",
        "first_day",
    )


def apply_selector_replacements(site: Site, replacements: Mapping[str, str]) -> Site:
    """Return a site config whose selectors match both the old and new classes, so both page designs can be parsed."""
    old_selectors = site.selectors
    return site.with_selectors(
        {
            field: replace(
                old_selectors[field], classes=(*old_selectors[field].classes, name)
            )
            for field, name in replacements.items()
        }
    )


def reparse_cards(
    pages: DataFrame, replacements: Mapping[str, str], site: Site = SITE
) -> DataFrame:
    """Reparse the cards on pages that use a replacement class, adding each page's ``repaired_fields``."""
    updated_site = apply_selector_replacements(site, replacements)
    count_selectors = {
        f"n_{field}": Selector(site.selectors[field].tag, (name,))
        for field, name in replacements.items()
    }
    contains_new_class = " OR ".join(
        [
            "false",
            *(
                f"contains(html, {literal(name)})"
                for name in set(replacements.values())
            ),
        ]
    )
    card_selectors = updated_site.selectors["card"], updated_site.pick(
        *CARD_TEXT_COLUMNS
    )
    parsed_pages = extract_elements(
        pages.filter(contains_new_class).select("page_id", "html"),
        counts=count_selectors,
        cards=card_selectors,
    )
    repaired_field_args = "".join(
        f", IF(n_{field} > 0, {literal(field)}, NULL)" for field in sorted(replacements)
    )
    annotated_pages = parsed_pages.selectExpr(
        "page_id", f"concat_ws(','{repaired_field_args}) AS repaired_fields", "cards"
    )
    return explode_cards(
        deduplicate_pages(annotated_pages.filter("repaired_fields != ''"))
    ).selectExpr("page_id", "card_pos", *CARD_TEXT_COLUMNS, "repaired_fields")
