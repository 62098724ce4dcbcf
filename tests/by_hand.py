"""Reference HTML and CSV parsers built on the Python standard library, used to validate the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

from tests.support import read_table_rows

ADDRESS_PATH = ("offers", "seller", "homeLocation", "address")
PAGE_FIELDS = {
    "model": ("model",),
    "title": ("name",),
    "year": ("vehicleModelDate",),
    "color": ("color",),
    "mileage": ("mileageFromOdometer", "value"),
    "price": ("offers", "price"),
    "seller": ("offers", "seller", "@type"),
    "location": (*ADDRESS_PATH, "addressLocality"),
    "state": (*ADDRESS_PATH, "addressRegion"),
    "image": ("image",),
}


class Page(HTMLParser):
    """HTML parser that extracts listing card attributes and JSON-LD script contents."""

    def __init__(self, html: str):
        super().__init__()
        self.cards = []
        self.scripts = []
        self._in_script = False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "article" and {"js--listing", "article--details"} & set(
            attributes.get("class", "").split()
        ):
            self.cards.append(attributes)
        if tag == "script" and attributes.get("type") == "application/ld+json":
            self.scripts.append("")
            self._in_script = True

    def handle_data(self, data):
        if self._in_script:
            self.scripts[-1] += data

    def handle_endtag(self, tag):
        self._in_script = False


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


@dataclass
class Detail:
    fetch: dict
    outcome: str
    car: object = None

    def at(self, *path: str) -> object:
        value = self.car
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        if path == ("image",) and not isinstance(value, list):
            return [value] if type(value) is str else None
        return str(value) if isinstance(value, RawJsonNumber) else value

    def fields(self) -> dict:
        return {
            name: self.at(*path) if self.outcome == "ok" else None
            for name, path in PAGE_FIELDS.items()
        }


@dataclass
class Card:
    page: dict
    number: int
    attributes: dict
    link: str | None
    price: str | None
    detail: Detail | None

    @property
    def outcome(self) -> str:
        return (
            self.detail.outcome
            if self.detail
            else "no_page" if self.link else "no_link"
        )

    @property
    def is_kept(self) -> bool:
        return self.outcome not in ("no_link", "no_page")

    @property
    def place(self) -> dict:
        return {"page_id": self.page["page_id"], "card_no": self.number}

    @property
    def source_model(self) -> str:
        return next(
            (
                model
                for model in ("myvi", "city", "vios")
                if model in self.page["url"].lower()
            ),
            "unknown",
        )

    def fields(self) -> dict:
        field_names = (
            "listing_id",
            "title",
            "installment",
            "year",
            "variant",
            "mileage",
            "transmission",
        )
        card_fields = {
            name: self.attributes.get(f"data-{name.replace('_', '-')}")
            for name in field_names
        }
        return card_fields | {
            "listing_image": self.attributes.get("data-image-src"),
            "price": self.price,
            "url": self.link,
        }


@cache
def details(dataset: str) -> list[Detail]:
    return [_parse_detail(fetch) for fetch in read_table_rows(dataset, "detail_pages")]


@cache
def cards(dataset: str) -> list[Card]:
    sorted_details = sorted(
        details(dataset),
        key=lambda detail: (detail.fetch["fetched_at"], detail.fetch["fetch_id"]),
    )
    latest_details = {
        (detail.fetch["url"], detail.fetch["fetched_at"].date()): detail
        for detail in sorted_details
    }
    parsed_cards = []
    for page in read_table_rows(dataset, "list_pages"):
        for card_no, attributes in enumerate(Page(page["html"] or "").cards, start=1):
            message = attributes.get("data-default-line-text", "")
            link = re.search(r"https://www\.autolot\.example/[\w-]+/\S+", message)
            link = link and link[0].removesuffix(".")
            price = re.search(r"RM\s*([0-9,]+)", message)
            detail = latest_details.get((link, page["fetched_at"].date()))
            parsed_cards.append(
                Card(page, card_no, attributes, link, price and price[1], detail)
            )
    return parsed_cards


def csv_files(dataset: str) -> Iterator[tuple[dict, list[dict], int]]:
    """Yield each CSV file, its valid records (with empty fields omitted) and its malformed record count."""
    for file in read_table_rows(dataset, "csv_drops"):
        if file["file_path"].lower().endswith(".csv"):
            records = []
            try:
                records.extend(
                    filter(
                        None,
                        csv.reader(
                            io.StringIO(file["content"], newline=""), strict=True
                        ),
                    )
                )
            except csv.Error:
                records.append([])
            header, *data_rows = records or [[]]
            valid_records = [
                _csv_record_to_dict(header, record)
                for record in data_rows
                if len(record) == len(header)
            ]
            yield file, valid_records, len(data_rows) - len(valid_records)


def parse_amount(text: object) -> int | None:
    cleaned = re.sub("RM|[, ]", "", text) if isinstance(text, str) else ""
    return int(cleaned) if re.fullmatch("[0-9]{1,9}", cleaned) else None


def _csv_record_to_dict(header: list[str], record: list[str]) -> dict:
    fields = {name: value for name, value in zip(header, record) if value}
    return fields | (
        {"image": re.findall("'([^']*)'", fields["image"])} if "image" in fields else {}
    )


def _parse_detail(fetch: dict) -> Detail:
    if fetch["html"] is None:
        return Detail(fetch, "no_page")
    script = next(iter(Page(fetch["html"]).scripts), "")
    try:
        document = json.loads(
            script, parse_int=RawJsonNumber, parse_float=RawJsonNumber
        )
    except ValueError:
        return Detail(fetch, "bad_json" if script else "no_script")
    if not document or not isinstance(document, list):
        return Detail(fetch, "not_a_list")
    detail = Detail(fetch, "ok", document[0])
    if not all(
        isinstance(detail.at(*parent), dict)
        for parent in (ADDRESS_PATH, ["mileageFromOdometer"])
    ):
        detail.outcome = "missing_parent"
    return detail
