"""Rental site configuration: URLs, pagination, HTML selectors, search filters and facilities."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Selector:
    """A rule for locating a value in an HTML page.

    An element matches if it has the given ``tag`` and, when ``classes`` is not empty, at least one of those classes.
    The value is the text of the ``nth`` match (zero-based, in document order), or that element's ``attribute`` if set.
    """

    tag: str
    classes: tuple[str, ...] = ()
    nth: int = 0
    attribute: str | None = None

    def __post_init__(self) -> None:
        if self.nth < 0:
            raise ValueError(f"nth counts from 0, got {self.nth}")
        classes = (
            (self.classes,) if isinstance(self.classes, str) else tuple(self.classes)
        )
        object.__setattr__(self, "classes", classes)
        object.__setattr__(self, "tag", self.tag.lower())
        object.__setattr__(self, "attribute", self.attribute and self.attribute.lower())


# "card" and "count_text" are scoped to the page; all other selectors are scoped to a card.
DEFAULT_SELECTORS = {
    "card": Selector("div", ("stay-card",)),
    "count_text": Selector("div", ("result-count",)),
    "href": Selector("a", attribute="href"),
    "title_text": Selector("meta", attribute="content"),
    "top_row": Selector("div", ("top-row",)),
    "room_text": Selector("div", ("info-line",)),
    "facility_text": Selector("div", ("info-line",), nth=1),
    "price_text": Selector("div", ("price-box",)),
    "rating_text": Selector("span", ("score",)),
    "rating_box_text": Selector("div", ("rating-box",)),
    "reviews_text": Selector("span", ("sr-note",), nth=1),
}


@dataclass(frozen=True)
class Site:
    """Configuration for a rental site that returns ``page_size`` results per page, up to ``max_results`` per search.

    Set ``commas_in_counts`` to derive page counts from result counts with thousands separators, such as ``1,234``.
    """

    host: str = "stays.example"
    search_prefix: str = "http://www.stays.example/s/"
    search_suffix: str = "/homes"
    page_size: int = 20
    max_results: int = 300
    commas_in_counts: bool = False
    selectors: Mapping[str, Selector] = field(
        default_factory=lambda: dict(DEFAULT_SELECTORS)
    )

    @property
    def max_pages(self) -> int:
        """The page count of a search that exceeds the site's result limit."""
        return -(-self.max_results // self.page_size)

    def pick(self, *names: str) -> dict[str, Selector]:
        """Return the named selectors in the requested order."""
        return {name: self.selectors[name] for name in names}

    def with_selectors(self, overrides: Mapping[str, Selector]) -> Site:
        """Return a copy of this site with the given selectors added or overridden."""
        return replace(self, selectors={**self.selectors, **overrides})

    @classmethod
    def from_json(cls, text: str) -> Site:
        """Parse a site from a JSON object keyed by field name, using defaults for omitted fields and selectors."""
        settings = json.loads(text)
        selectors = {
            name: Selector(**spec)
            for name, spec in settings.pop("selectors", {}).items()
        }
        return cls(**settings).with_selectors(selectors)


SITE = Site()


@dataclass(frozen=True)
class SearchFilter:
    """A search filter applied to every place. The unfiltered search has the label ``''``."""

    label: str
    room_type: str | None = None
    superhost: bool = False

    @property
    def query_string(self) -> str:
        """The query string to append to a place's search URL. The site accepts it without percent-encoding."""
        parameters = []
        if self.room_type is not None:
            parameters.append(f"room_types[]={self.room_type}")
        if self.superhost:
            parameters.append("superhost=true")
        return "?" + "&".join(parameters) if parameters else ""


# Results are capped per search, so each place is also searched by room type, with and without the superhost filter.
STANDARD_FILTERS = (
    SearchFilter(""),
    SearchFilter("super_hosts", superhost=True),
    SearchFilter("entire_homes", "Entire home"),
    SearchFilter("entire_home_super_hosts", "Entire home", superhost=True),
    SearchFilter("hotel_rooms", "Hotel room"),
    SearchFilter("hotel_room_super_hosts", "Hotel room", superhost=True),
    SearchFilter("private_rooms", "Private room"),
    SearchFilter("private_room_super_hosts", "Private room", superhost=True),
    SearchFilter("shared_rooms", "Shared room"),
    SearchFilter("shared_room_super_hosts", "Shared room", superhost=True),
)


@dataclass(frozen=True)
class Crawl:
    """The searches to run: every combination of ``filters`` and ``places`` (columns ``place_alias`` and ``slug``)."""

    places: DataFrame
    filters: Sequence[SearchFilter] = STANDARD_FILTERS
    site: Site = SITE


@dataclass(frozen=True)
class Facility:
    """A facility's display name on listing cards and the name of its flag column."""

    name: str
    column: str


# Facilities with a flag column in every listing record, in stored column order.
STANDARD_FACILITIES = (
    Facility("Gym", "gym_bool"),
    Facility("Wifi", "wifi_bool"),
    Facility("Self check-in", "self_check_in_bool"),
    Facility("Air conditioning", "air_conditioning_bool"),
    Facility("Pets allowed", "pets_allowed_bool"),
    Facility("Indoor fireplace", "indoor_fireplace_bool"),
    Facility("Hot tub", "hot_tub_bool"),
    Facility("Free parking", "free_parking_bool"),
    Facility("Pool", "pool_bool"),
    Facility("Kitchen", "kitchen_bool"),
    Facility("Breakfast", "breakfast_bool"),
    Facility("Elevator", "elevator_bool"),
    Facility("Washer", "washer_bool"),
    Facility("Dryer", "dryer_bool"),
    Facility("Heating", "heating_bool"),
    Facility("Waterfront", "waterfront_bool"),
    Facility("Dishwasher", "dishwasher_bool"),
    Facility("Beachfront", "beachfront_bool"),
    Facility("Ski-in/Ski-out", "ski_in_ski_out_bool"),
    Facility("Terrace", "terrace_bool"),
    Facility("Sonos sound system", "sonos_sound_system_bool"),
    Facility("BBQ grill", "bbq_grill_bool"),
    Facility("Hair dryer", "hair_dryer_bool"),
    Facility("Chef's kitchen", "chefs_kitchen_bool"),
    Facility("Wet bar", "wet_bar_bool"),
    Facility("Sun loungers", "sun_loungers_bool"),
    Facility("Home theater", "home_theater_bool"),
    Facility("Housekeeping", "housekeeping_bool"),
    Facility("Gated property", "gated_property_bool"),
    Facility("Gas fireplace", "gas_fireplace_bool"),
    Facility("Plunge pool", "plunge_pool_bool"),
    Facility("Infinity pool", "infinity_pool_bool"),
    Facility("Sun deck", "sun_deck_bool"),
    Facility("Game room", "game_room_bool"),
    Facility("Surround sound system", "surround_sound_system_bool"),
    Facility("Resort access", "resort_access_bool"),
)
