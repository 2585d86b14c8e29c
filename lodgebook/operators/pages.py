"""Extract raw text fields from HTML pages.

HTML is parsed in the scan stage, and only the extracted fields are passed downstream. Pages are therefore
deduplicated after parsing: parsing an occasional duplicate costs far less than shuffling all the HTML.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from lodgebook.config import SITE, Selector, Site
from lodgebook.functions import paging
from lodgebook.functions.markup import Markup
from lodgebook.operators.grouping import alias_expressions
from lodgebook.schemas import CARD_TEXT_COLUMNS, LONG, TEXT, build_schema

# Target amount of HTML to parse at a time. The parser's arrays use a few times as much memory.
_BYTES_PER_BATCH = 2 << 20


def map_pages(
    pages: DataFrame,
    extract: Callable[[Markup], list[pa.Array]],
    output_types: Mapping[str, DataType],
) -> DataFrame:
    """Replace ``html`` with the columns that ``extract`` returns for each batch, named and typed by ``output_types``.

    Spark cannot prune columns or push filters through this step, so select and filter before it.
    """
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    passthrough_cols = [field.name for field in passthrough_fields]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = 1 + batch.num_rows * _BYTES_PER_BATCH // max(batch.nbytes, 1)
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                yield pa.record_batch(
                    [
                        *chunk.select(passthrough_cols).columns,
                        *extract(Markup(chunk["html"])),
                    ],
                    [*passthrough_cols, *output_types],
                )

    return pages.mapInArrow(
        parse_batches, StructType([*passthrough_fields, *build_schema(output_types)])
    )


def extract_elements(
    pages: DataFrame,
    fields: Mapping[str, Selector] | None = None,
    counts: Mapping[str, Selector] | None = None,
    cards: tuple[Selector, Mapping[str, Selector]] | None = None,
) -> DataFrame:
    """Replace ``html`` with columns extracted by selectors, in a single pass over each page.

    ``counts`` produce match counts and ``fields`` produce the matched value, or null if there is none. ``cards`` pairs
    the selector of a repeated block with its field selectors, and produces ``cards``, an array of structs.
    """
    fields, counts = fields or {}, counts or {}
    output_types: dict[str, DataType] = {
        **dict.fromkeys(counts, LONG),
        **dict.fromkeys(fields, TEXT),
    }
    if cards:
        output_types["cards"] = ArrayType(build_schema(dict.fromkeys(cards[1], TEXT)))

    def extract(markup: Markup) -> list[pa.Array]:
        arrays = [
            *map(markup.count, counts.values()),
            *(markup.pick(selector, markup.pages) for selector in fields.values()),
        ]
        if cards:
            starts = markup.find(cards[0])
            scope = starts, markup.ends[starts]
            arrays.append(
                markup.per_page(
                    starts,
                    {
                        name: markup.pick(selector, scope)
                        for name, selector in cards[1].items()
                    },
                )
            )
        return arrays

    return map_pages(pages, extract, output_types)


def parse_search_results(
    pages: DataFrame,
    site: Site = SITE,
    card_fields: Sequence[str] = CARD_TEXT_COLUMNS,
    count: bool = False,
) -> DataFrame:
    """Replace ``html`` with ``cards`` if ``card_fields`` is non-empty, and with ``count_text`` if ``count`` is set."""
    cards = (site.selectors["card"], site.pick(*card_fields)) if card_fields else None
    return extract_elements(
        pages, fields=site.pick("count_text") if count else None, cards=cards
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate on ``page_id``, since the log may deliver a request more than once."""
    return pages.dropDuplicates(["page_id"])


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode ``cards`` into one row per card, with the page's other columns, ``card_pos`` and the card's fields."""
    passthrough_cols = [name for name in pages.columns if name != "cards"]
    return pages.selectExpr(
        *passthrough_cols, "posexplode(cards) AS (card_pos, card)"
    ).selectExpr(*passthrough_cols, "card_pos", "card.*")


def extract_card_rows(
    pages: DataFrame, site: Site = SITE, card_fields: Sequence[str] = CARD_TEXT_COLUMNS
) -> DataFrame:
    """Return one row of raw strings per listing card, with all page columns except ``html``."""
    return explode_cards(
        deduplicate_pages(
            parse_search_results(pages.filter("html IS NOT NULL"), site, card_fields)
        )
    )


def extract_count_texts(pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Return one row per page, replacing ``html`` with ``count_text``, the raw result count line."""
    return deduplicate_pages(
        parse_search_results(pages, site, card_fields=(), count=True)
    )


def with_result_count(pages: DataFrame) -> DataFrame:
    """Add ``first_item``, ``last_item``, ``total`` and ``capped``, parsed from ``count_text``."""
    return pages.selectExpr(
        "*", *alias_expressions(paging.parse_result_count("count_text"))
    )


def with_page_count(
    pages: DataFrame, site: Site = SITE, strict: bool = False
) -> DataFrame:
    """Add ``n_pages``. If ``count_text`` is unparseable, default to 1 and set ``fallback``, or fail if ``strict``."""
    parsed_count = paging.parse_page_count("count_text", site)
    error_message = "concat('Unreadable result count on page ', page_id, ': ', coalesce(count_text, 'none found'))"
    n_pages = (
        f"coalesce({parsed_count}, raise_error({error_message}))"
        if strict
        else paging.get_page_count_or_default("count_text", site)
    )
    return pages.selectExpr(
        "*", f"{n_pages} AS n_pages", f"{parsed_count} IS NULL AS fallback"
    )
