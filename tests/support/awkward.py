"""Generate input tables of edge cases that are schema-valid but rare in real data.

All data is synthetic, and many strings are deliberately malformed. Rows are sampled from small pools of
values so that ties, duplicates and unparseable strings occur frequently.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable
from datetime import datetime, timedelta
from random import Random

from lodgebook.schemas import FLAG_COLUMNS, LETTER_COLUMNS, LIST_COLUMNS
from tests.support.tables import (
    BOM,
    EM_SPACE,
    NBSP,
    SETTINGS,
    START,
    captured,
    card,
    fetch,
    page_html,
    stored,
)

PLACES = {
    "velmar": "Velmar--Upper-Vale",
    "velmar_super_hosts": "Velmar-Heights",
    "007": "St.-Ørn's--Vale--Mark",
    "a/b=c %41 é": "Odd?Town",
    "": "--Nameless",
}
LABELS = [row["search_filter"] for row in SETTINGS["search_filters"]]
QUERY_STRINGS = [
    "",
    "?superhost=true",
    "?room_types[]=Entire home",
    "?room_types[]=Hotel room&superhost=true",
]

CARD_STRINGS = {
    "href": [None, "", "?", "/rooms/1", "/rooms/2??a", "/rooms/3?x=1&region=2"],
    "title_text": [
        None,
        "",
        " - null - ",
        "A - null - B - null - C",
        ' "Quoted", \\ \r\nline\r 😀 ',
        "\n",
        '"',
        "#1",
        f"{BOM}\0\x85",
    ],
    "top_row": [
        None,
        "",
        " in ",
        "Hotel room in ",
        "Room in inn in Velmar",
        "Loft IN Velmar",
        "a in in b",
    ],
    "price_text": [
        None,
        "",
        "$",
        "$1,200/ night",
        "$85/night",
        "Was $100 Price:$85",
        "$ 85",
        "$85d",
        "€85",
        "$85/,",
        f"${NBSP}85{NBSP}/",
        "$8.5$9",
        "$85\n",
        "$.5",
        "$1e3",
        "Price:Price:$4",
        "$٨٥",
    ],
    "rating_text": [
        None,
        "",
        "New",
        "4.5 (12)",
        f"4,5{NBSP}(12)",
        f"4.5{NBSP}(1,200)",
        f" 5 {NBSP}x( 7 )",
        f"4{NBSP}(12",
        f"4{NBSP}(1(2){NBSP}x",
        f"4{NBSP}(3(",
        f"4{NBSP}{NBSP}(3)",
        f"4{NBSP}(3😀",
        f"4{NBSP}(3\n",
    ],
}
ROOM_TOKENS = [
    "2 guests",
    "1 guest",
    "16+ guests",
    "Studio",
    " Studio ",
    "studio",
    "3 Studio",
    "1 bedroom",
    "2 bedrooms",
    "two bedrooms",
    "3 total bedrooms",
    "4 total bedrooms here",
    "2 total",
    "1 bed",
    f"2{NBSP}beds",
    "5\nbeds",
    "1.5 baths",
    "1 bath",
    "x baths",
    "Half-bath",
    "2 Half bath",
    f"2 shared{EM_SPACE} baths",
    "1 shared bath",
    "1 private bath",
    "a very long token",
    "",
    "·",
]
FACILITIES = [
    "Gym",
    "Wifi",
    "Self check-in",
    "Chef's kitchen",
    "Resort access",
    "wifi",
    "Wifi ",
    "Sauna",
    "Kids' playroom",
    "露天風呂",
    "",
    "${user}",
]
COUNT_TEXTS = [
    None,
    "",
    "1 – 20 of 300+ stays",
    "1 – 20 of 41 stays",
    "1 – 20 of 40 stays",
    "1 – 20 of <b>61</b> stays",
    "0 – 0 of 0 stays",
    "1 &ndash; 20 of 400+ stays",
    "1 – 20 of 1,234 stays",
    "1 - 20 of 41 stays +",
    "1,300+ stays",
    "1 – 2 – 3 of 45 of 9+",
    " of ",
    "1 – 20 of 1234567890 stays",
]
SNAPSHOT_RATINGS = [
    None,
    "",
    "4.5 out of 5;4.5 (12)",
    "x;4.512 reviews (12)",
    "x;4.5 (1,200)",
    ";4 (12;out of 5",
    f"x;4.5 \t(12){NBSP}",
    f"x;4.5{NBSP}(12)",
    "x;4 a(1(2) b",
    "x;4 (1234567890)",
    "x;4 (12\t",
]
FILE_NAMES = [
    f"{alias}_{ending}"
    for alias in (
        "velmar",
        "velmar_super_hosts",
        "velmar_hotel_room_super_hosts",
        "_super_hosts",
        "x\ny",
        "007",
        "",
    )
    for ending in (
        "2024-01-11.csv",
        "2024-01-12.csv",
        "2024-01-14.csv",
        "2024-02-30.csv",
        "2024-01-12 copy.csv",
    )
]
OUTLINES = [
    None,
    "",
    "<a>x</a><a href=/2><h1></h1><li>1<li>2<b>3</ul>4",
    "<article>a<p>b &amp; <style>c</style>d",
]


class EdgeCaseGenerator(Random):
    def some(self, pool: list, max_size: int) -> list:
        return self.choices(pool, k=self.randint(0, max_size))

    def mostly(
        self, default: object, *alternatives: object, share: float = 0.7
    ) -> object:
        return default if self.random() < share else self.choice(alternatives)

    def time(self) -> datetime:
        return START + timedelta(
            hours=self.choice([0, 2, 2, 23, 24, 50]),
            microseconds=self.mostly(0, 1, 500_000),
        )

    def card(self) -> dict:
        overrides = {
            name: self.choice(pool)
            for name, pool in CARD_STRINGS.items()
            if self.random() < 0.5
        }
        for name, pool in (("room_text", ROOM_TOKENS), ("facility_text", FACILITIES)):
            overrides[name] = self.mostly(
                " · ".join(self.some(pool, 5)), None, share=0.9
            )
        return card(self.randint(1, 40), **overrides)

    def captured(self, card_id: int) -> dict:
        return {
            **captured(card_id, at=self.time()),
            **self.card(),
            "place_alias": self.choice([*PLACES, "new"]),
        }

    def fetch(self, page_id: int) -> dict:
        slug = self.choice([*PLACES.values(), "Unlisted"])
        query = self.choice(QUERY_STRINGS)
        separator = self.mostly("&" if "?" in slug + query else "?", "&", "?")
        offset = self.mostly(self.choice([20, 20, 40, 40, 60]), 0, "020", 30, "20\n")
        query += self.mostly(f"{separator}items_offset={offset}", "", share=0.6)
        body = page_html(
            [self.card() for _ in range(self.randint(0, 3))], self.choice(COUNT_TEXTS)
        )
        body = self.mostly(
            body, None, "", body.replace("</div>", "", 3), body.rpartition("</DIV>")[0]
        )
        row = fetch(page_id, query, body, self.time(), self.randint(1, 5), slug)
        return {
            **row,
            "stored_at": row["fetched_at"]
            + timedelta(hours=1, microseconds=self.randint(0, 1)),
        }

    def stored(self) -> dict:
        ds = f"2024-03-{self.choice([1, 2, 3, 6, 10]):02d}{self.choice([' 08:00:00', ' 08:00:00.5', ''])}"
        return {
            **stored(0, self.randint(1, 30)),
            "place_alias": self.choice(list(filter(None, PLACES))),
            "ds": self.mostly(
                ds,
                None,
                "",
                "2024-02-30 08:00",
                "2024-3-1 08:00",
                "2024-03-01T08",
                "later",
            ),
            "search_filter": self.choice([None, "unheard_of", *LABELS]),
            "title": self.choice([None, "", "Nest", f"Den {self.randint(1, 300)}"]),
            "type": self.choice(
                [None, "", "Entire cabin", "Entirely", "Hotel room", "Private room"]
            ),
            "location": self.choice([None, "", "Velmar", "velmar"]),
            "price": self.choice(
                [None, 0.0, -5.0, 9.0, 10.0, 50.0, 50.0, 50.0, 51.5, 250.0, 251.0]
            ),
            "avg_rating": self.choice([None, 4.5, 4.5, 5.0]),
            **{
                name: self.choice([None, 0.0, 2.0, 7.0])
                for name in ("n_reviews", "beds", "bedrooms", "half_baths")
            },
            **{
                name: self.choice([None, True, False])
                for name in ("is_studio", *FLAG_COLUMNS[:4], FLAG_COLUMNS[-1])
            },
        }

    def history(self) -> list[dict]:
        rows = [self.stored() for _ in range(500)]
        rows += self.choices(rows, k=60)
        rows += [
            stored(0, 100 + n + step, place_alias=f"link {n}", day=None)
            for n in range(6)
            for step in (0, 1)
        ]
        rows += [
            stored(0, 99, place_alias="", day=10),
            stored(0, 1, place_alias="007", day=11),
        ]
        return [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]

    def letter_row(self) -> dict:
        card_fields = self.card()
        return {
            "a": self.mostly(
                f"https://stays.example/rooms/{self.randint(1, 9)}?v",
                None,
                "",
                "xhttps://a",
            ),
            "b": card_fields["title_text"],
            "c": card_fields["top_row"],
            "d": card_fields["room_text"],
            "e": self.choice(
                [card_fields["price_text"], "$85 / night", "😀85", "$8,5/,", "$85//"]
            ),
            "f": self.mostly(
                "·".join(self.some(FACILITIES, 4)).replace(" ", ""),
                None,
                "[]",
                "Self check-in",
            ),
            "g": self.choice(SNAPSHOT_RATINGS),
            "h": self.choice([None, "", "12 reviews"]),
        }

    def list_row(self) -> dict:
        return {
            "url": self.mostly("https://stays.example/rooms/1", None),
            "room_info": self.mostly(
                str(self.some(ROOM_TOKENS, 4)),
                None,
                "[",
                "['1 bed · Studio']",
                share=0.9,
            ),
            "basic_facilities": self.mostly(
                str(self.some(FACILITIES, 4)), None, "['", """['a", "b']""", share=0.9
            ),
        }

    def snapshot_rows(self, make_row: Callable[[], dict]) -> list[dict]:
        return [
            {"file_name": name, "row_no": row_no, **make_row()}
            for name in FILE_NAMES
            for row_no in self.sample(range(16), self.choice([1, 7, 14, 16, 16]))
        ]

    def csv_body(self) -> str:
        columns, make_row = self.choice(
            [(LETTER_COLUMNS, self.letter_row), (LIST_COLUMNS, self.list_row)]
        )
        header = self.sample(columns, len(columns))
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(
            self.mostly(
                header,
                header[1:],
                [*header, header[0]],
                [name.upper() for name in header],
            )
        )
        for _ in range(self.randint(0, 6)):
            fields = list(map(make_row().get, header))
            writer.writerow(self.mostly(fields, fields[1:], [*fields, ""], [], [""]))
        body = buffer.getvalue()
        unclosed_quote = body + "," * (len(header) - 1) + '"open\n""'
        return self.choice(
            [
                body,
                body,
                BOM + body,
                f"{BOM}\r\n\n{body}\r\n",
                body.rstrip("\r\n"),
                unclosed_quote,
                "",
                BOM,
            ]
        )

    def place_list(self, list_id: int) -> dict:
        pools = {"slugs": [*PLACES.values(), None], "aliases": [*PLACES, "new", None]}
        return {
            "list_id": list_id,
            **{
                name: self.mostly(self.some(pool, 2), None)
                for name, pool in pools.items()
            },
        }

    def answer(self, answer_id: int) -> dict:
        names = [
            None,
            "",
            "exit",
            "EXIT",
            "WIFI_bool",
            "Price",
            "sauna_bool",
            "Sauna_Bool",
            "a `b`.c",
            "it's ${x}",
        ]
        return {
            "answer_id": answer_id,
            "facility": self.choice([*FACILITIES, "Walk-in/Out", "walk in-out", "ÉTÉ"]),
            "is_new": self.mostly("y", "Y", "n"),
            "column_name": self.choice(names),
        }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables except ``search_filters`` and ``facilities``."""
    generator = EdgeCaseGenerator(seed)
    fetch_log = [generator.fetch(page_id) for page_id in range(400)]
    bodies = [*OUTLINES, *(page["html"] for page in fetch_log[:20])]
    return {
        "places": [
            {"place_alias": alias, "slug": slug} for alias, slug in PLACES.items()
        ],
        "place_lists": [generator.place_list(list_id) for list_id in range(150)],
        "facility_answers": [generator.answer(answer_id) for answer_id in range(40)],
        "search_pages": fetch_log + generator.sample(fetch_log, 40),
        "pages": [
            {"page_id": page_id, "html": body} for page_id, body in enumerate(bodies)
        ],
        "card_texts": [generator.captured(card_id) for card_id in range(400)],
        "listing_history": generator.history(),
        "letter_rows": generator.snapshot_rows(generator.letter_row),
        "list_rows": generator.snapshot_rows(generator.list_row),
        "csv_files": [
            {"file_name": name, "body": generator.csv_body()} for name in FILE_NAMES
        ],
    }
