"""Pure-Python reference implementations of the fetch log jobs. Methods named after a job yield its expected rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from datetime import timedelta

from lodgebook.schemas import CARD_TEXT_COLUMNS, FLAG_COLUMNS
from tests.support import dom
from tests.support.compare import read_table_rows
from tests.support.tables import NBSP

SEARCH_KEY = ("run_id", "place_alias", "search_filter")
PAGE_KEY = (*SEARCH_KEY, "page_no", "page_id")


def part(text: str | None, separator: str, index: int) -> str | None:
    parts = [] if text is None else text.split(separator)
    return parts[index] if index < len(parts) else None


def parse_number(text: str | None) -> float | None:
    return float(text) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text or "") else None


def count(text: str | None) -> int | None:
    return int(text) if re.fullmatch(r"[0-9]{1,9}", text or "") else None


def parse_price(text: str | None) -> float | None:
    amount_text = part(part(text, "$", 1), " ", 0) or ""
    return parse_number(amount_text.removesuffix("/").replace(",", "").strip())


def parse_rating(text: str | None) -> tuple[float | None, float | None]:
    tokens = part(text, NBSP, 0), part((part(text, NBSP, 1) or "")[:-1], "(", 1)
    values = tuple(parse_number((token or "").strip()) for token in tokens)
    return (None, None) if None in values else values


def parse_room_counts(text: str | None) -> dict:
    tokens = [token.split() for token in (text or "").split(" · ")]
    quantities = {}
    for words in tokens:
        match words:
            case ["Studio" | "Half-bath" as unit]:
                quantities[unit] = "0"
            case [] | [_]:
                quantities, tokens = {}, []
                break
            case [quantity, "total", _, _, *_]:
                quantities["bedrooms"] = quantity
            case [quantity, *unit]:
                quantities["-".join(unit)] = quantity

    def get_quantity(*units: str) -> float | None:
        return parse_number(
            next((quantities[unit] for unit in units if unit in quantities), None)
        )

    return {
        "guests": get_quantity("beds"),
        "bedrooms": get_quantity("bedrooms", "bedroom", "Studio"),
        "beds": get_quantity("beds"),
        "is_studio": ["Studio"] in tokens,
        "baths": get_quantity("baths", "bath"),
        "half_baths": get_quantity("Half-bath"),
        "shared_baths": get_quantity("shared-baths"),
    }


def pick(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object] | tuple[str, ...]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else tuple(row[name] for name in key)].append(
            row
        )
    return groups


def fetch_order(page: dict) -> tuple:
    return page["fetched_at"], page["page_id"]


def page_url(first_url: str, page_no: int) -> str:
    separator = "&" if "?" in first_url else "?"
    return (
        first_url
        if page_no == 1
        else f"{first_url}{separator}items_offset={20 * (page_no - 1)}"
    )


def extract_card_strings(card: dom.Element) -> dict:
    return {
        "href": card.attribute("a", "href"),
        "title_text": card.attribute("meta", "content"),
        "top_row": card.text("div.top-row"),
        "room_text": card.text("div.info-line"),
        "facility_text": card.text("div.info-line", 1),
        "price_text": card.text("div.price-box"),
        "rating_text": card.text("span.score"),
        "rating_box": card.text("div.rating-box"),
        "reviews": card.text("span.sr-note", 1),
    }


def to_letter_layout(card: dict) -> dict:
    return {
        "a": None if card["href"] is None else "https://stays.example" + card["href"],
        "b": card["title_text"],
        "c": card["top_row"],
        "d": card["room_text"],
        "e": part(card["price_text"], "Price:", 1),
        "f": (
            "[]"
            if card["facility_text"] is None
            else card["facility_text"].replace(" ", "")
        ),
        "g": card["rating_box"],
        "h": card["reviews"],
    }


def parse_page_count(count_text: str | None) -> int | None:
    total_text = part(count_text, " of ", 1) or "+"
    total = None if "+" in total_text else count(part(total_text, " ", 0))
    return 15 if "300+" in (count_text or "") else total and (total + 19) // 20


class ReferenceCrawl:
    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.facilities = {
            row["flag_pos"]: row["facility"]
            for row in read_table_rows(folder, "facilities")
        }
        self.plan = dict(self._searches())
        requests = {
            row["page_id"]: row for row in read_table_rows(folder, "search_pages")
        }
        self.log = list(map(self._read, requests.values()))
        self.fetched = [page for page in self.log if page["html"] is not None]
        self.usable = {
            (page["run_id"], page["url"]): page
            for page in sorted(self.fetched, key=fetch_order)
        }

    def _searches(self) -> Iterator[tuple[str, dict]]:
        for filter_row in read_table_rows(self.folder, "search_filters"):
            room_type = (
                filter_row["room_type"] and f"room_types[]={filter_row['room_type']}"
            )
            query = "&".join(
                filter(None, [room_type, filter_row["superhost"] and "superhost=true"])
            )
            for place in read_table_rows(self.folder, "places"):
                url = f"http://www.stays.example/s/{place['slug']}/homes{query and '?'}{query}"
                yield url, {
                    "place_alias": place["place_alias"],
                    "search_filter": filter_row["search_filter"],
                }

    def _label(self, url: str) -> dict:
        page_no = (count(url.rpartition("items_offset=")[2]) or 0) // 20 + 1
        for first_url, search in self.plan.items():
            if page_url(first_url, page_no) == url:
                return {**search, "page_no": page_no}
        return {"place_alias": None, "search_filter": None, "page_no": None}

    def _read(self, row: dict) -> dict:
        page = dom.parse(row["html"])
        page_count = parse_page_count(page.text("div.result-count"))
        return {
            **row,
            **self._label(row["url"]),
            "day": row["fetched_at"].date(),
            "count_text": page.text("div.result-count"),
            "n_pages": 1 if page_count is None else page_count,
            "fallback": page_count is None,
            "cards": [
                extract_card_strings(card) for card in page.select("div.stay-card")
            ],
            "classes": Counter(
                (element.tag, name)
                for element in page.descendants()
                for name in element.classes
            ),
        }

    def _recorded_searches(self, n_pages: int | None = None) -> Iterator[list[dict]]:
        for (run_id, url), first_page in self.usable.items():
            if url in self.plan:
                last_page_no = n_pages or first_page["n_pages"]
                next_pages = (
                    self.usable.get((run_id, page_url(url, page_no)))
                    for page_no in range(2, last_page_no + 1)
                )
                yield [first_page, *filter(None, next_pages)]

    def _records(self, page: dict, **extra_columns: object) -> Iterator[dict]:
        for card_pos, card in enumerate(page["cards"]):
            location = part(card["top_row"], " in ", 1)
            card_facilities = (
                []
                if card["facility_text"] is None
                else card["facility_text"].split(" · ")
            )
            yield {
                "page_id": page["page_id"],
                "card_pos": card_pos,
                **extra_columns,
                "ds": str(page["fetched_at"]),
                "search_filter": page["search_filter"],
                "url": (
                    None
                    if card["href"] is None
                    else part("http://stays.example" + card["href"], "?", 0)
                ),
                "title": part(card["title_text"], " - null - ", 0),
                "type": None if location is None else part(card["top_row"], " in ", 0),
                "location": location,
                **parse_room_counts(card["room_text"]),
                "price": parse_price(card["price_text"]),
                **dict(
                    zip(("avg_rating", "n_reviews"), parse_rating(card["rating_text"]))
                ),
                **{
                    name: self.facilities[pos] in card_facilities
                    for pos, name in enumerate(FLAG_COLUMNS, start=1)
                },
            }

    @staticmethod
    def _result_count(page: dict) -> dict:
        total_text = part(part(page["count_text"], " of ", 1), " ", 0)
        range_text = None if total_text is None else part(page["count_text"], " of ", 0)
        return {
            "first_item": count(part(range_text, " – ", 0)),
            "last_item": count(part(range_text, " – ", 1)),
            "total": count((total_text or "").replace("+", "")),
            "capped": None if total_text is None else "+" in total_text,
        }

    def extract_cards(self) -> Iterator[dict]:
        for page in self.log:
            for pos, card in enumerate(page["cards"]):
                yield {
                    "page_id": page["page_id"],
                    "card_pos": pos,
                    **pick(card, *CARD_TEXT_COLUMNS),
                }

    def raw_snapshot_create(self) -> Iterator[dict]:
        for page in self.log:
            for pos, card in enumerate(page["cards"]):
                yield {
                    "page_id": page["page_id"],
                    "card_pos": pos,
                    **to_letter_layout(card),
                }

    def listings_from_pages(self) -> Iterator[dict]:
        for page in self.log:
            yield from self._records(page, place_alias=page["place_alias"])

    def stream_listing_ingest(self) -> Iterator[dict]:
        for page in self.log:
            if page["place_alias"] is not None:
                yield from self._records(
                    page, place_alias=page["place_alias"], scrape_day=page["day"]
                )

    def result_counts(self) -> Iterator[dict]:
        return (
            {**pick(page, "page_id", "count_text"), **self._result_count(page)}
            for page in self.log
        )

    def page_counts(self) -> Iterator[dict]:
        return (pick(page, "page_id", "n_pages", "fallback") for page in self.fetched)

    def next_page_urls(self) -> Iterator[dict]:
        for page in self.fetched:
            for page_no in range(
                2, 0 if "items_offset=" in page["url"] else page["n_pages"] + 1
            ):
                url = page_url(page["url"], page_no)
                yield {
                    "page_id": page["page_id"],
                    "page_no": page_no,
                    "run_id": page["run_id"],
                    "page_url": url,
                }

    def record_searches(self) -> Iterator[dict]:
        for pages in self._recorded_searches():
            for page in pages:
                yield {
                    **pick(page, *PAGE_KEY),
                    "n_pages": pages[0]["n_pages"],
                    "n_records": len(page["cards"]),
                }

    def record_searches_fixed_pages(self) -> Iterator[dict]:
        for pages in self._recorded_searches(n_pages=3):
            for page in pages:
                yield {**pick(page, *PAGE_KEY), "n_records": len(page["cards"])}

    def crawl_all_places(self) -> Iterator[dict]:
        history = sorted(
            read_table_rows(self.folder, "listing_history"),
            key=lambda row: row["row_id"],
        )
        crawled_place_days = set(
            {row["place_alias"]: part(row["ds"], " ", 0) for row in history}.items()
        )
        crawls = group_rows(
            (page for pages in self._recorded_searches() for page in pages),
            ("run_id", "place_alias"),
        )
        crawl_starts = [
            (min(page["fetched_at"] for page in pages), *key)
            for key, pages in crawls.items()
        ]
        for started_at, run_id, place in sorted(crawl_starts):
            if (place, str(started_at.date())) not in crawled_place_days:
                crawled_place_days.add((place, str(started_at.date())))
                for page in crawls[run_id, place]:
                    yield from self._records(page, run_id=run_id, place_alias=place)

    def snapshot_round_trip(self) -> Iterator[dict]:
        snapshots = group_rows(
            self.daily_csv_snapshots(), ("search_alias", "scrape_day")
        )
        for first_page, *_ in self._recorded_searches():
            label = first_page["search_filter"]
            snapshots.setdefault(
                (
                    f"{first_page['place_alias']}{label and '_'}{label}",
                    first_page["day"],
                ),
                [],
            )
        for (alias, day), rows in snapshots.items():
            prev_rows = snapshots.get((alias, day - timedelta(days=1)))
            counts = {"prev_rows": len(prev_rows or [])} | {
                f"{name}_matches": sum(
                    new[name] == old[name] is not None
                    for new, old in zip(rows, prev_rows or [])
                )
                for name in "abcdefgh"
            }
            metadata = {
                "file_name": f"{alias}_{day}.csv",
                "search_alias": alias,
                "scrape_day": day,
                "n_rows": len(rows),
            }
            yield metadata | (dict.fromkeys(counts) if prev_rows is None else counts)

    def resume_frontier(self) -> Iterator[dict]:
        attempts = Counter((page["run_id"], page["url"]) for page in self.log)
        for run_id, place in group_rows(self.log, ("run_id", "place_alias")):
            for first_url, search in self.plan.items():
                n_pages = self.usable.get((run_id, first_url), {}).get("n_pages") or 1
                for page_no in (
                    range(1, n_pages + 1) if search["place_alias"] == place else ()
                ):
                    url = page_url(first_url, page_no)
                    if (run_id, url) not in self.usable:
                        n_failed = attempts[run_id, url]
                        yield {
                            "run_id": run_id,
                            **search,
                            "page_no": page_no,
                            "page_url": url,
                            "n_failed": n_failed,
                        }

    def search_completeness(self) -> Iterator[dict]:
        for pages in self._recorded_searches():
            result_count = pick(self._result_count(pages[0]), "total", "capped")
            cards = [card for page in pages for card in page["cards"]]
            n_listings = len({part(card["href"], "?", 0) for card in cards} - {None})
            yield {
                **pick(pages[0], *SEARCH_KEY),
                **result_count,
                "n_pages_used": len(pages),
                "n_cards": len(cards),
                "n_listings": n_listings,
                "shortfall": result_count["total"]
                and max(min(result_count["total"], 300) - n_listings, 0),
            }

    def daily_csv_snapshots(self) -> Iterator[dict]:
        snapshots = {}
        for pages in sorted(
            self._recorded_searches(), key=lambda pages: fetch_order(pages[0])
        ):
            place = pages[0]["place_alias"]
            label = pages[0]["search_filter"]
            snapshots[f"{place}_{label}" if label else place, pages[0]["day"]] = pages
        for (alias, day), pages in snapshots.items():
            for row_no, row in enumerate(
                to_letter_layout(card) for page in pages for card in page["cards"]
            ):
                cells = {
                    name: value or None
                    for name, value in {**row, "a": part(row["a"], "?", 0)}.items()
                }
                yield {
                    "search_alias": alias,
                    "scrape_day": day,
                    "row_no": row_no,
                    **cells,
                }

    def selector_health(self) -> Iterator[dict]:
        for (day,), pages in group_rows(self.fetched, ("day",)).items():
            cards = [card for page in pages for card in page["cards"]]
            null_flags = {
                name: [card[name] is None for card in cards]
                for name in CARD_TEXT_COLUMNS
            }
            for name, missing in {
                **null_flags,
                "card": [not page["cards"] for page in pages],
            }.items():
                yield {
                    "fetch_day": day,
                    "field": name,
                    "n_checked": len(missing),
                    "n_missing": sum(missing),
                    "missing_share": sum(missing) / len(missing) if missing else None,
                }

    def markup_class_census(self) -> Iterator[dict]:
        for tag, name in {key for page in self.log for key in page["classes"]}:
            pages = [page for page in self.log if (tag, name) in page["classes"]]
            yield {
                "tag": tag,
                "class_name": name,
                "n_elements": sum(page["classes"][tag, name] for page in pages),
                "n_pages": len(pages),
                "first_day": min(page["day"] for page in pages),
                "last_day": max(page["day"] for page in pages),
            }

    def select_page_elements(self) -> Iterator[dict]:
        for row in read_table_rows(self.folder, "pages"):
            page = dom.parse(row["html"])
            yield {
                "page_id": row["page_id"],
                "n_links": len(page.select("a")),
                "first_href": page.attribute("a", "href"),
                "meta_content": page.attribute("meta", "content"),
                "heading": page.text("h1"),
                "ad_text": page.text("div.ad"),
                "article_text": page.text("article"),
                "second_item": page.text("li", 1),
            }

    def stream_crawl_health(self) -> Iterator[dict]:
        pages_by_hour = group_rows(
            self.log,
            lambda page: page["fetched_at"].replace(minute=0, second=0, microsecond=0),
        )
        for hour, pages in pages_by_hour.items():
            yield {
                "hour_start": hour,
                "n_pages": len(pages),
                "n_failed": sum(page["html"] is None for page in pages),
                "n_cardless": sum(
                    page["html"] is not None and not page["cards"] for page in pages
                ),
                "n_cards": sum(len(page["cards"]) for page in pages),
                "n_late": sum(
                    page["stored_at"] - page["fetched_at"] > timedelta(hours=1)
                    for page in pages
                ),
            }

    def stream_search_completion(self) -> Iterator[dict]:
        for pages in group_rows(
            (page for page in self.fetched if page["page_no"]), SEARCH_KEY
        ).values():
            first_page = max(
                (page for page in pages if page["page_no"] == 1),
                key=fetch_order,
                default=None,
            )
            n_expected = first_page and max(first_page["n_pages"], 1)
            received_pages = {page["page_no"] for page in pages}
            yield {
                **pick(pages[0], *SEARCH_KEY),
                "n_expected": n_expected,
                "n_arrived": len(received_pages),
                "is_complete": first_page is not None
                and received_pages.issuperset(range(1, n_expected + 1)),
                "last_fetched_at": max(page["fetched_at"] for page in pages),
            }
