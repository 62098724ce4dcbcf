"""Match listing cards to their detail pages as both streams arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr

from forecourt.plans.scrape.cards import extract_cards
from forecourt.schemas import INT, LONG, layout
from forecourt.streaming.runner import LateEventJob

MAX_WAIT_SECONDS = 600

_MICROS_PER_SECOND = 1_000_000
_MAX_WAIT_MICROS = MAX_WAIT_SECONDS * _MICROS_PER_SECOND
_FETCHED_AT_MICROS_EXPR = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', fetched_at) AS micros"


class CardDetailMatch(LateEventJob):
    """Matches each URL on each list page to its first successful fetch within ten minutes, if any.

    A stream-stream join would pair every card of the pinned listing with every fetch of it.
    Instead, time is bucketed into slots as long as the maximum wait, and each fetch is assigned to its
    own slot and the previous one. Each card is then matched to the next fetch with the same URL and slot.
    """

    name = "card_matches"
    reads = ("list_pages", "detail_pages")
    keys = ["page_id", "url"]
    schema = layout(
        "page_id url fetch_id wait_seconds slot",
        page_id=LONG,
        fetch_id=LONG,
        wait_seconds=INT,
        slot=LONG,
    )
    scope = ["url", "slot"]
    timeline = "slot"
    day_number = f"slot div {24 * 3600 // MAX_WAIT_SECONDS}"
    history_schema = layout(
        "url slot micros page_id fetch_id",
        slot=LONG,
        micros=LONG,
        page_id=LONG,
        fetch_id=LONG,
    )

    def prepare(
        self, list_pages_df: DataFrame, detail_pages_df: DataFrame
    ) -> DataFrame:
        slot_expr = f"micros div {_MAX_WAIT_MICROS}"
        cards_df = (
            extract_cards(list_pages_df, [])
            .filter("url IS NOT NULL")
            .selectExpr("url", _FETCHED_AT_MICROS_EXPR, "page_id")
        )
        fetches_df = detail_pages_df.filter("html IS NOT NULL").selectExpr(
            "url", _FETCHED_AT_MICROS_EXPR, "fetch_id"
        )
        return cards_df.selectExpr("*", f"{slot_expr} AS slot").unionByName(
            fetches_df.selectExpr(
                "*", f"explode(array({slot_expr} - 1, {slot_expr})) AS slot"
            ),
            allowMissingColumns=True,
        )

    def condense(self, events_df: DataFrame) -> DataFrame:
        return events_df.distinct()

    def derive(self, history_df: DataFrame) -> DataFrame:
        lookahead_window = Window.partitionBy(*self.scope).orderBy(desc("micros"))
        next_fetch = expr(
            "min(IF(fetch_id IS NULL, NULL, struct(micros, fetch_id)))"
        ).over(lookahead_window)
        cards_df = history_df.withColumn("next", next_fetch).filter(
            "page_id IS NOT NULL"
        )
        matches_df = cards_df.withColumn(
            "next", expr(f"IF(next.micros - micros <= {_MAX_WAIT_MICROS}, next, NULL)")
        )
        wait_expr = f"(next.micros - micros) div {_MICROS_PER_SECOND} AS wait_seconds"
        return matches_df.selectExpr(
            "page_id", "url", "next.fetch_id", wait_expr, "slot"
        ).distinct()

    def result(self) -> DataFrame:
        return super().result().drop("slot")
