"""A small synthetic test dataset in which nearly every value is an edge case.

It satisfies only the constraints that the real tables guarantee. The data is skewed, with a third of each table
belonging to one listing. Timestamps and prices have low cardinality, so ties and duplicates are common.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from forecourt import schemas
from forecourt.plans.scrape.cards import SITE

PINNED_LISTING_ID = "7"
IDS = [
    *map(str, range(8, 60)),
    "007",
    "7 ",
    "",
    "None",
    "nan",
    "é",
    "😀",
    "￮",
    "i" * 256,
]
MODELS = [
    "Myvi",
    "Myvi",
    "myvi",
    "MYVI",
    "City",
    "CITY",
    *["Vios"] * 3,
    "vios",
    "",
    "None",
    "m" * 21,
    "m" * 51,
]
STATES = (
    ["Torvana"] * 6
    + ["Belisar"] * 3
    + ["TORVANA", "Torvana ", "Île Dorrin", "Nowhere", "", "nan"]
)
PRICES = [
    *(
        "35800",
        "35800",
        "35,800",
        "RM 35,800",
        " 35800 ",
        "35800.0",
        "35800.5",
        "-12.5",
        "3.5e4",
        "1e400",
        "+7",
        ".5",
    ),
    *(
        "0",
        "000",
        "-0",
        "10000",
        "10000.01",
        "50000",
        "50001",
        "90000",
        "500001",
        "999999999",
        "1000000000",
        "2 500",
    ),
    *(
        "21000",
        "24500",
        "30000",
        "41000",
        "52000",
        "POA",
        "nan",
        "inf",
        "12d",
        "",
        "３５８００",
        "35800\n",
        "\t35800",
    ),
]
YEARS = [
    "2015",
    "2018",
    "2018",
    "2020",
    "2021",
    "2018.0",
    " 2019 ",
    "2.018e3",
    "2018.5",
    "1999",
    "-1",
    "10000",
]
YEARS += ["2,018", "99999999999", "unknown", "", None]
MILEAGES = [
    "62500",
    "62,500",
    "61 000",
    "70000",
    "58000",
    "0",
    "-5",
    "62500.0",
    "60 - 65K KM",
    "9" * 19,
    "",
    None,
]
INSTALLMENTS = [
    "RM 421/month",
    "RM 1,234/month",
    "RM99.5/month",
    "RM 300 monthly",
    "N/A",
    "",
    "9" * 61,
    None,
    None,
]
VARIANTS = ["1.5 Aero", "1.5 aero", "1.3 Pico", "1.3 Pico", "", "v" * 51]
TITLES = [
    *(
        "Myvi 1.5 Aero",
        "MYVI 1.3 PICO",
        '16" rims, "as new"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
    ),
    *(
        "lone\rreturn",
        " padded ",
        "#first",
        "二手车 🚗",
        "\u2028",
        "😀" * 255,
        "t" * 256,
        "",
        '""',
        "None",
        None,
    ),
]
URLS = [
    f"{SITE}/cars/a/1",
    f"{SITE}/cars/b/2",
    f"{SITE}/cars/c/3",
    "",
    "ü" * 80,
    "u" * 81,
    "u" * 256,
]
PHOTOS = [f"https://img.example/{index}.jpg" for index in range(12)]
PHOTO_LISTS = [
    PHOTOS[:1],
    PHOTOS[:3],
    PHOTOS[4:6],
    ['https://img.example/é "q".jpg', None, ""],
    [None],
    [],
    None,
]
PHOTO_TEXTS = [
    *map(
        json.dumps,
        (
            PHOTOS[:2],
            PHOTOS[1:5] * 2,
            ["", None, 1, "1", True, ["x"], {"a": "b"}, "l" * 255, "l" * 256],
        ),
    ),
    *(
        '["https://cut',
        '["a"] tail',
        "['single']",
        '{"a": "b"}',
        '"alone"',
        ' ["\\u00e9"] ',
    ),
    *(PHOTOS[7], "NaN", "[]", "", None),
]
STATUSES = ["Success"] * 4 + [
    "success",
    "Failed",
    "FAILED",
    "Pending",
    "pending",
    " Success",
    "Running",
    "",
    None,
]
LAKE_FILES = [
    *(
        f"raw/listings/{name}"
        for name in (
            "myvi_20250314.parquet",
            "myvi_20250310.parquet",
            "CITY_20250314.PARQUET",
        )
    ),
    *(
        f"raw/listings/{name}"
        for name in (
            "data_20250314.parquet",
            "vios_20250230.parquet",
            "vios_x20250301.parquet",
        )
    ),
    *(
        f"raw/listings/{name}"
        for name in (
            "manual/myvi_20250310 (1).parquet",
            "20250314/final.parquet",
            "_.parquet",
        )
    ),
    *(
        "raw/listings/myvi_20250314.parquet.tmp",
        "archive/listings/myvi_20250314.parquet",
        "RAW/listings/a_1.parquet",
    ),
]
LINKS = [f"{SITE}/cars/advert-{index}/{index}" for index in range(24)]

# Script body templates for listing detail pages; CAR is a placeholder for the car's JSON.
SCRIPTS = ["[CAR]"] * 12 + [
    *(
        ' \n[CAR, {"@type": "BreadcrumbList"}, "x", 1.50] ',
        '[{"@type": "BreadcrumbList"}, CAR]',
        "[[CAR]]",
        "[null]",
    ),
    *(
        '["text"]',
        "CAR",
        "[]",
        "null",
        "12",
        "[CAR",
        "[CAR,]",
        "[CAR]]",
        "[CAR] tail",
        "[CAR],[CAR]",
        "['a']",
        " ",
        "",
    ),
]
SCRIPT_TAGS = ['<script type="application/ld+json">'] * 3 + [
    "<SCRIPT id=ld TYPE='application/ld+json' >",
    "<script data-note='a > b' type=application/ld+json>",
]
DECOYS = [
    *(
        "",
        "<p>1 < 2</p>",
        '<script data-type="application/ld+json">[1]</script>',
        "<script src=a.js></script>",
    ),
    '<!-- <script type="application/ld+json">[2]</script> <article class="js--listing"> -->',
    "<script>document.write('<article class=\"js--listing\">')</script>",
    '<svg><title/><path d="M0 0"/></svg>',
    '<svg><STYLE type="text/css" /></svg>',
    "<div title='<article class=\"js--listing\">'></div>",
    '<articles class="js--listing"></articles><article></article><article data-class="js--listing"></article>',
]
CLASSES = ['"js--listing"'] * 4 + [
    *(
        '"a\n article--details b"',
        "'x js--listing'",
        "js--listing",
        '"js--listing-ad"',
        '"JS--LISTING"',
        '""',
    ),
]
RAW_ATTRIBUTE_VALUES = [
    *(
        '"1.5 Aero"',
        '"RM 421/month"',
        "'say \"hi\"'",
        '"a > b"',
        '"two\nlines, too"',
        '"cr\r\nlf"',
    ),
    *('" padded "', "bare"),
    *(
        '"&amp;quot; &quot;&#x27;&#9733;&#128512;&eacute;"',
        '"R&D &unknown; &"',
        '"back\\slash"',
        '"#1 二手"',
        '""',
        None,
    ),
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    return {
        "search_sources": _make_search_sources(),
        "state_regions": [
            {"state": state, "region": region}
            for state, region in (
                ("Torvana", "Centre"),
                ("Belisar", "North"),
                ("Île Dorrin", "North"),
                ("", "East"),
            )
        ],
        "list_pages": [generator.list_page(page_id) for page_id in range(40)],
        "detail_pages": [generator.detail_page(fetch_id) for fetch_id in range(260)],
        "csv_drops": [generator.csv_drop(file_id) for file_id in range(40)],
        "lake_listings": generator.with_repeats(generator.lake_row, 700),
        "daily_sink": generator.with_repeats(generator.sink_row, 500),
        "staging_listings": generator.with_repeats(generator.staging_row, 1500),
        "prod_listings": generator.with_repeats(generator.prod_row, 1200),
        "recent_listings": [
            generator.memory_entry(listing_id)
            for listing_id in ["gone", *IDS[::3], "None"][::-1]
        ],
        "listing_images": generator.images(),
        "batch_log": generator.with_repeats(generator.status_record, 400),
    }


def _make_search_sources() -> list[dict]:
    searches = [
        ("/MYVI?page_number=X&q=city", 1, 3),
        ("/city?page_number=X&again=page_number=X", 2, 2),
        ("/vios?page_number=x", 2, 4),
        ("/other?page_number=X", 5, 4),
        ("/MYVI?page_number=X&q=city", -1, 1),
    ]
    return [
        {
            "source_id": source_id,
            "url_template": SITE + path,
            "first_page": first_page,
            "last_page": last_page,
        }
        for source_id, (path, first_page, last_page) in enumerate(searches)
    ]


class _RandomDataGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def hot(self, hot_key, other_keys):
        return hot_key if self.random() < 1 / 3 else self.choice(other_keys)

    def time(self, start: str, days: int) -> datetime:
        time_of_day = self.one(
            timedelta(0),
            timedelta(hours=2, minutes=30),
            timedelta(days=1, microseconds=-1),
        )
        return (
            datetime.fromisoformat(start)
            + timedelta(self.randrange(days))
            + time_of_day
        )

    def fetch_time(self) -> datetime:
        """Return a timestamp near midnight, on a five-minute boundary or one microsecond after it."""
        offset = timedelta(
            minutes=5 * self.randrange(-6, 6), microseconds=self.one(0, 0, 1)
        )
        return datetime(2025, 3, 16) + offset

    def with_repeats(self, row_factory, num_rows: int) -> list[dict]:
        rows = [row_factory() for _ in range(num_rows)]
        return rows + self.choices(rows, k=num_rows // 5)

    def listing(self) -> dict:
        return {
            "listing_id": self.hot(PINNED_LISTING_ID, [*IDS, None, None]),
            "car_model": self.choice(MODELS),
            "title": self.choice(TITLES),
            "price": self.choice(PRICES),
            "installment": self.choice(INSTALLMENTS),
            "year": self.choice(YEARS),
            "mileage": self.choice(MILEAGES),
            "variant": self.choice(VARIANTS),
            "transmission": self.one("Automatic", ""),
            "color": self.one("Red", "Red", "é" * 20, "c" * 21, "NaN", None),
            "location": self.one("Arumere", "Arumere", "l" * 81, "", None),
            "state": self.choice(STATES),
            "url": self.choice(URLS),
            "listing_image": self.choice(PHOTOS),
        }

    def with_gaps(self, row: dict, *preserved_columns: str) -> dict:
        return {
            name: value if name in preserved_columns or self.random() > 0.05 else None
            for name, value in row.items()
        }

    def lake_row(self) -> dict:
        row = self.listing() | {
            "model": self.choice(MODELS),
            "seller": "Person",
            "image": self.choice(PHOTO_LISTS),
        }
        file_metadata = {
            "file_path": self.hot(LAKE_FILES[0], LAKE_FILES),
            "landed_at": self.time("2025-03-11", 5),
        }
        return self.with_gaps(row, "variant", "transmission") | file_metadata

    def sink_row(self) -> dict:
        row = self.listing() | {
            "year": self.one(0, 2018),
            "image": self.one(PHOTOS[0], "None"),
        }
        return self.with_gaps(row) | {"extracted_date": self.time("2025-02-01", 45)}

    def staging_row(self) -> dict:
        row = self.listing() | {
            "image": self.choice(PHOTO_TEXTS),
            "variant": self.one(*VARIANTS, None),
        }
        return row | {
            "processing_date": self.time(self.one("2024-12-20", "2025-01-08"), 16)
        }

    def prod_row(self) -> dict:
        listing_id = self.hot(PINNED_LISTING_ID, IDS[5:])
        row = {
            "listing_id": listing_id,
            "dim_car_model": self.one("Myvi", "Myvi", "Myvi", "myvi", "City", ""),
            "fct_price": self.one(
                -1,
                0,
                1,
                9,
                10,
                1023,
                1024,
                35800,
                35801,
                45468,
                10**12,
                self.randrange(60000),
            ),
            "fct_installment": self.one(-1, 0, 1, 332, 421, 10**9),
            "fct_year": self.one(2017, 2018, 2018, 2019, 2021, 1900, 2**31 - 1),
            "fct_mileage": self.one(
                -5000, 0, 1, 45000, 50000, 50001, 55000, 10**15, self.randrange(120_000)
            ),
            "dim_color": self.one("Red", "Blue"),
            "dim_location": "Arumere",
            "dim_state": self.choice(STATES),
            "url": self.choice(URLS),
            "image": "[]",
            "dim_processing_date": self.time(
                "2024-08-01", 40 if listing_id < "3" else 150
            ).date(),
        }
        return self.with_gaps(row) | (
            {"dim_processing_date": None} if listing_id == "40" else {}
        )

    def memory_entry(self, listing_id: str) -> dict:
        entry = {
            "car_model": "Myvi",
            "price": self.one(1, 40000),
            "extracted_date": self.time("2025-03-08", 12).date(),
        }
        return self.with_gaps(entry) | {"listing_id": listing_id}

    def images(self) -> list[dict]:
        pairs = {
            (listing_id, f"p{self.randrange(150)}")
            for listing_id in IDS
            for _ in range(self.randrange(4))
        }
        pairs |= {(PINNED_LISTING_ID, f"own{index}") for index in range(150)}
        pairs |= {(listing_id, "stock") for listing_id in IDS[:21]}
        pairs |= {(f"dealer{index}", "forecourt") for index in range(20)}
        repost_ids = [f"repost{index}" for index in self.sample(range(90), 90)]
        pairs |= {
            (listing_id, f"c{index + offset}")
            for index, listing_id in enumerate(repost_ids)
            for offset in range(3)
        }
        return [
            {"listing_id": listing_id, "image_url": url}
            for listing_id, url in sorted(pairs)
        ]

    def status_record(self) -> dict:
        return {
            "batch_id": self.hot("b0", [f"b{index}" for index in range(25)]),
            "job_name": self.one(*schemas.JOB_ORDER, "Extract"),
            "processed_time": self.one(*[self.time("2025-03-01", 12)] * 5, None),
            "status": self.choice(STATUSES),
            "row_count": self.one(-1, 0, 49, 50, 100, 100, 101, 200, 201, 10**15, None),
        }

    def card(self) -> str:
        link = self.hot(
            LINKS[0],
            [
                *LINKS,
                f"{SITE}/cars/never/fetched",
                f"{SITE}/short",
                "https://else.example/a/b",
            ],
        )
        price = self.one(
            "RM 35,800",
            "RM35800",
            "RM\n41,000",
            "RM ,",
            "FIRM, RM 9",
            "RM 1,000,000,000",
            "on request",
        )
        attributes = [
            f"class={self.choice(CLASSES)}",
            f'data-listing-id="{self.one(*IDS[:6], "", "a&amp;b")}"',
            f'data-default-line-text = "Is it at {price}? {link}{self.one("", ".", ". Thanks", "..", f" {LINKS[1]}")}"',
        ]
        for name in (
            "data-title",
            "DATA-INSTALLMENT",
            "data-year",
            "data-variant",
            "data-image-src",
            "data-mileages",
        ):
            value = self.choice(RAW_ATTRIBUTE_VALUES)
            attributes.append(name if value is None else f"{name}={value}")
        sampled_attributes = self.sample(attributes, self.one(6, 8, 9, 9, 9))
        return f"<{self.one('article', 'ARTICLE')} {self.one(' ', chr(10)).join(sampled_attributes)}>text</article>"

    def list_page(self, page_id: int) -> dict:
        source = self.choice(_make_search_sources())
        cards = "".join(
            self.choice(DECOYS) + self.card() for _ in range(self.randrange(14))
        )
        return {
            "page_id": page_id,
            "source_id": self.one(*[source["source_id"]] * 9, 99),
            "url": source["url_template"].replace("=X", f"={self.randrange(1, 5)}"),
            "fetched_at": self.fetch_time(),
            "html": self.one(*[f"<html><body>{cards}</body></html>"] * 8, "", None),
        }

    def car(self) -> str:
        def make_json(**raw_fields: str) -> str:
            members = (
                f'"{name}": {value}'
                for name, value in raw_fields.items()
                if self.random() > 0.04
            )
            return self.one(
                *["{" + ", ".join(members) + "}"] * 40, "null", '"text"', "[]"
            )

        state = self.one('"Torvana"', '""', "null")
        address = make_json(
            addressLocality='"Arum\\u00e8re \\"old\\" \\/"', addressRegion=state
        )
        seller = make_json(
            **{"@type": '"Person"'}, homeLocation=make_json(address=address)
        )
        price = self.one(
            "35800",
            "41000",
            '"RM 35,800"',
            "35800.50",
            "3.5e4",
            "-0",
            "1" * 25,
            '"POA"',
            "null",
        )
        return make_json(
            name=json.dumps(
                self.one(*TITLES, "a, 1.50 b"), ensure_ascii=self.one(True, False)
            ),
            model='"Myvi"',
            vehicleModelDate=self.one("2018", '"2018.0"', "2018.0"),
            color='"Red"',
            image=json.dumps(
                self.one(
                    *PHOTO_LISTS,
                    PHOTOS[0],
                    ["it's \\ here"],
                    False,
                    7,
                    {"url": PHOTOS[0]},
                )
            ),
            mileageFromOdometer=make_json(value=self.one("62500", '"60 - 65K KM"')),
            offers=make_json(price=price, seller=seller),
        )

    def detail_page(self, fetch_id: int) -> dict:
        script = f"{self.choice(SCRIPT_TAGS)}{self.choice(SCRIPTS).replace('CAR', self.car())}</script>"
        html = f'<head>{self.choice(DECOYS)}{script}<script type="application/ld+json">[3]</script></head>'
        return {
            "fetch_id": fetch_id,
            "url": self.hot(LINKS[0], LINKS),
            "fetched_at": self.fetch_time(),
            "html": self.one(*[html] * 14, self.choice(DECOYS), None),
        }

    def csv_drop(self, file_id: int) -> dict:
        columns = schemas.CSV_LISTING.names
        header = self.one(columns, columns, columns[:-1], [*columns[::-1], "extra"])
        buffer = io.StringIO()
        newline = self.one("\n", "\r\n")
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=self.one(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        )
        writer.writerow(header)
        for _ in range(self.one(0, 5, 15, 15)):
            row = self.listing() | {
                "image": self.one(
                    str(PHOTOS[:2]), str(PHOTOS[:3]).replace(",", "\n"), "[]", ""
                )
            }
            fields = [row.get(name) for name in header]
            writer.writerow(self.one(*[fields] * 12, fields[:4], [*fields, ""], []))
        content = buffer.getvalue()
        truncated = content + "," * (len(header) - 1) + self.one('"', '"cut, ""off""\n')
        return {
            "file_id": file_id,
            "file_path": f"raw/listings/data_{file_id % 35}{self.one('.csv', '.csv', '.CSV', '.csv.tmp')}",
            "landed_at": self.time("2024-10-01", 9),
            "content": self.one(
                content,
                content,
                content.removesuffix(newline),
                newline + content,
                truncated,
                truncated,
                "",
            ),
        }
