"""Shared CLI options and query parameters."""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from pathlib import Path

from forecourt.functions.bands import PriceBands

Option = tuple[str, dict]


def option(flag: str, description: str, **settings) -> Option:
    return flag, {"help": description, **settings}


def required_option(flag: str, description: str, **settings) -> Option:
    return option(flag, description, required=True, **settings)


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, or ``now`` for the current time."""
    return (
        datetime.now().replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )


def json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def price_bands(text: str) -> PriceBands:
    """Parse ``label:upper_bound`` pairs into bands from zero. The last may be unbounded: ``cheap:20000,dear``."""
    labels, _, edges = zip(*(band.partition(":") for band in text.split(",")))
    return PriceBands(
        (0, *(float(edge) if edge else math.inf for edge in edges)), labels
    )


DATA = required_option("--data", "a dataset or warehouse folder")
LAKE = required_option("--lake", "the root folder of the lake")
WAREHOUSE = required_option("--warehouse", "the warehouse folder")
RUN_DATE = required_option(
    "--run-date",
    "the date stamped on the lake files, as YYYYMMDD",
    type=date.fromisoformat,
)
RUN_TIME = option(
    "--run-time",
    "names the run; the same time skips finished stages",
    type=moment,
    default="now",
)
SOURCE = option(
    "--source",
    "Parquet rows, such as one batch's folder, to use in place of all of staging",
)
DATABASE_OPTIONS = (
    required_option("--url", "the database's JDBC address"),
    option(
        "--properties",
        "a JSON file of connection properties, such as user and password",
        type=json_file,
    ),
)

SELECTION_OPTIONS = (
    option("--model", "dashboard: the car model"),
    option(
        "--years", "dashboard: the first and last manufacturing year", type=int, nargs=2
    ),
    option(
        "--min-sample",
        "dashboard: the fewest prices for a state and year to be shown",
        type=int,
    ),
)
QUERY_PARAMETERS = (
    *SELECTION_OPTIONS,
    option(
        "--bands",
        "custom_price_bands: like cheap:20000,middling:50000,dear",
        type=price_bands,
    ),
    option("--per-model", "newest_cars: adverts per model", type=int),
    option("--per-state", "balanced_state_sample: adverts per state", type=int),
    option(
        "--learn-before",
        "models: learn from adverts before this day",
        type=date.fromisoformat,
    ),
    option(
        "--score-until",
        "price_cut_risk: the last first day to score",
        type=date.fromisoformat,
    ),
    option("--model-path", "fair_price_model: where to save the model"),
)
