"""Row-by-row Python reference implementation of the agency's rules, used to verify the Spark jobs."""

import struct
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from estate_analytics.sources.schemas import (
    DEAL_VALUE_COLUMNS,
    LISTING_VALUE_COLUMNS,
    ROOM_VALUE_COLUMNS,
)
from tests.tables import Rows


def deduplicate_and_sort_by_seq(feed: Rows) -> Rows:
    return sorted(
        {row["seq"]: row for row in feed}.values(), key=lambda row: row["seq"]
    )


def get_listing_id(change: dict) -> int | None:
    if "deal_id" not in change:
        return change.get("object_id")
    return change.get("old_object_id" if change["op"] == "DELETE" else "new_object_id")


def _safe_multiply(left: float | None, right: float | None) -> float | None:
    return None if left is None or right is None else left * right


def _safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    return None if numerator is None or not denominator else numerator / denominator


def _compute_commission(price: float) -> Decimal:
    return Decimal(str(price)).quantize(Decimal("0.01"), ROUND_HALF_UP) * Decimal(
        "0.05"
    )


class AgencyModel:
    """In-memory model of the tables. ``cascading`` enables all rules, as in ``cascade_all_rules``."""

    def __init__(self, tables: dict[str, Rows], cascading: bool = False):
        self.cascading = cascading
        self.listings = {row["id"]: dict(row) for row in tables["listings"]}
        self.deals = {row["id"]: dict(row) for row in tables.get("deals", [])}
        self.rooms = list(tables.get("listing_rooms", []))
        self.realtors = {row["id"] for row in tables.get("realtors", [])}
        non_null_ratings = [
            row for row in tables.get("ratings", []) if row["rate"] is not None
        ]
        self.low_rated = {
            row["object_id"] for row in non_null_ratings if row["rate"] < 2
        }
        self.bonuses: dict[int, Decimal] = {}
        self.history: list[tuple] = []
        self.log: list[int] = []

    def table(self, name: str) -> list[tuple]:
        """Return a table's rows as tuples of its declared columns."""
        if name == "listing_rooms":
            return [tuple(map(room.get, ROOM_VALUE_COLUMNS)) for room in self.rooms]
        rows, value_columns = (
            (self.deals, DEAL_VALUE_COLUMNS)
            if name == "deals"
            else (self.listings, LISTING_VALUE_COLUMNS)
        )
        return [(key, *map(row.get, value_columns)) for key, row in rows.items()]

    def change_listing(self, change: dict) -> tuple:
        self.listings.pop(change["object_id"], None)
        if change["op"] != "DELETE":
            cost = _safe_multiply(change.get("square"), change.get("cost_per_m2"))
            self.listings[change["object_id"]] = {**change, "cost": cost}
            self._record_price(change["object_id"], change)
        return ("accepted",)

    def request_room(self, request: dict) -> tuple:
        """Add the room if the request is valid, and return the verdict and excess area."""
        listing_id, room_type, room_area = map(request.get, ROOM_VALUE_COLUMNS)
        listing_area = self.listings.get(listing_id, {}).get("square")
        existing_areas = [
            room["square"]
            for room in self.rooms
            if room["object_id"] == listing_id and room["square"] is not None
        ]
        excess = None
        if existing_areas and room_area is not None and listing_area is not None:
            excess = round(round(room_area + sum(existing_areas) - listing_area, 6))
        if excess is not None and excess > 0:
            return "over_capacity", excess
        if room_type not in (1, 2, 3, 4, None) or (
            room_area is not None and room_area <= 0
        ):
            return "bad_room", excess
        if listing_id is not None and listing_id not in self.listings:
            return "unknown_listing", excess
        self.rooms.append(request)
        return "accepted", excess

    def change_deal(self, change: dict) -> tuple:
        """Apply the deal change if it is valid, and return the verdict and price warning flag."""
        verdict = self._verdict(change)
        if verdict != "accepted":
            return verdict, False
        op = change["op"]
        listing = self.listings.get(get_listing_id(change))
        price_warning = op != "DELETE" and self._is_off_price(
            change["new_cost"], listing.get("cost")
        )
        if op == "DELETE":
            self.deals.pop(change["deal_id"], None)
            if (
                change["old_realtor_id"] in self.bonuses
                and change["old_cost"] is not None
            ):
                self.bonuses[change["old_realtor_id"]] -= _compute_commission(
                    change["old_cost"]
                )
        else:
            if op == "INSERT" or change["deal_id"] in self.deals:
                self.deals[change["deal_id"]] = {
                    name: change[f"new_{name}"] for name in DEAL_VALUE_COLUMNS
                }
            realtor_id = change["new_realtor_id"]
            self.bonuses[realtor_id] = self.bonuses.get(
                realtor_id, 0
            ) + _compute_commission(change["new_cost"])
        if listing is not None and op != "UPDATE":
            listing["status"] = op == "DELETE"
            if self.cascading:
                derived_cost = _safe_multiply(
                    listing.get("square"), listing.get("cost_per_m2")
                )
                listing["cost"] = (
                    listing.get("cost") if derived_cost is None else derived_cost
                )
                self._record_price(get_listing_id(change), change)
        self.log.append(change["seq"])
        return verdict, price_warning

    def apply_feeds(self, tables: dict[str, Rows]) -> dict[tuple, tuple]:
        """Apply all three feeds interleaved by time, and return outcomes keyed by feed and ``seq``."""
        handlers = {
            "listing_changes": self.change_listing,
            "room_requests": self.request_room,
            "deal_changes": self.change_deal,
        }
        queues = defaultdict(list)
        for priority, feed in enumerate(handlers):
            max_ts = {}
            for row in deduplicate_and_sort_by_seq(tables[feed]):
                listing_id = get_listing_id(row)
                max_ts[listing_id] = max(max_ts.get(listing_id, row["ts"]), row["ts"])
                queues[listing_id].append(
                    (max_ts[listing_id], priority, row["seq"], feed, row)
                )
        for queue in queues.values():
            queue.sort(reverse=True)

        outcomes = {}

        def apply_next_change(listing_id: int | None) -> None:
            *_, seq, feed, row = queues[listing_id].pop()
            outcomes[feed, seq] = handlers[feed](row)

        # Apply deal changes in seq order across listings, because they share the bonus balances.
        for row in deduplicate_and_sort_by_seq(tables["deal_changes"]):
            while ("deal_changes", row["seq"]) not in outcomes:
                apply_next_change(get_listing_id(row))
        for listing_id, queue in queues.items():
            while queue:
                apply_next_change(listing_id)
        return outcomes

    def _verdict(self, change: dict) -> str:
        if change["op"] == "DELETE":
            if not self.cascading:
                return "accepted"
            if None in (change["old_realtor_id"], change["old_cost"]):
                return "incomplete"
            return (
                "accepted" if change["old_realtor_id"] in self.bonuses else "no_balance"
            )
        listing_id = change["new_object_id"]
        is_insert = change["op"] == "INSERT"
        if is_insert and self.listings.get(listing_id, {}).get("status") is False:
            return "already_sold"
        if any(change[f"new_{name}"] is None for name in DEAL_VALUE_COLUMNS):
            return "incomplete"
        if is_insert and listing_id in self.low_rated:
            return "low_rated"
        if (
            listing_id not in self.listings
            or change["new_realtor_id"] not in self.realtors
        ):
            return "unknown_reference"
        return "accepted"

    def _record_price(self, listing_id: int, change: dict) -> None:
        listing = self.listings[listing_id]
        self.history.append(
            (
                listing_id,
                _safe_divide(listing["cost"], listing.get("square")),
                change["ts"],
            )
        )

    @staticmethod
    def _is_off_price(price: float, asking_price: float | None) -> bool:
        ratio = _safe_divide(
            price,
            asking_price and struct.unpack("f", struct.pack("f", asking_price))[0],
        )
        return ratio is not None and not 0.8 <= ratio <= 1.2
