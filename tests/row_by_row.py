"""Row-by-row Python reference implementation of the venue's rules, used to validate the distributed jobs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import reduce

from tallyhouse.model import STORED_TABLES, TABLES
from tallyhouse.plain_sql import with_shared_definitions
from tests.compare import query_folder
from tests.tables import OPEN_END_DATE, read_books

_DECIMAL_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


def product(*factors: Decimal | int) -> Decimal:
    """Multiply the factors exactly, then round once to 12 decimal places."""
    return _DECIMAL_CONTEXT.quantize(
        reduce(_DECIMAL_CONTEXT.multiply, factors), Decimal("1e-12")
    )


def shortest_distances(edges: list[tuple], sources: list) -> dict:
    """Map each reachable node to ``(hops, nearest source)``, breaking ties by the lowest source."""
    distances, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        distances.update({node: (hops, source) for node, source in frontier.items()})
        candidates = [
            (frontier[a], b)
            for edge in edges
            for a, b in (edge, edge[::-1])
            if a in frontier and b not in distances
        ]
        frontier, hops = {
            node: source for source, node in sorted(candidates, reverse=True)
        }, hops + 1
    return distances


def components(edges: list[tuple]) -> dict:
    """Map each node to the lowest node in its connected component."""
    component_ids = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in component_ids:
            component_ids.update(dict.fromkeys(shortest_distances(edges, [node]), node))
    return component_ids


class ReferenceVenue:
    """In-memory venue tables. Methods update them and return the expected output rows of the corresponding job."""

    def __init__(self, data_dir: str):
        self.folder = data_dir
        tables = read_books(data_dir)
        self.tables = {
            table.name: {row[table.key]: row for row in tables[table.name]}
            for table in STORED_TABLES
        }
        self.last_keys = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.accounts, self.orders = self.tables["accounts"], self.tables["spot_orders"]
        self.histories = {
            "client_statuses": defaultdict(list),
            "order_statuses": defaultdict(list),
        }
        for name in self.histories:
            for key in sorted(self.tables[name]):
                self._index(name, self.tables[name][key])
        self.refused = set()
        self.siblings = {
            (account["client_id"], account["currency_id"]): account
            for _, account in sorted(self.accounts.items(), reverse=True)
            if None not in (account["client_id"], account["currency_id"])
        }

    def rows(self, name: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.tables[name].values()]

    def valid(self, feed_name: str) -> list[dict]:
        return (
            query_folder(
                self.folder, with_shared_definitions(f"SELECT * FROM valid_{feed_name}")
            )
            .sort_by("feed_id")
            .to_pylist()
        )

    def positions(self) -> list[tuple]:
        active_counts = Counter(
            order["account_id"]
            for order in self.orders.values()
            if self._code(order) == "ACTIVE"
        )
        return [
            (key, row["balance_amt"], row["frozen_balance_amt"], active_counts[key])
            for key, row in self.accounts.items()
        ]

    def merge_statuses(self, changes: list[dict]) -> None:
        for change in changes:
            self._close("client_statuses", change["client_id"], change["valid_from"])
            self._insert("client_statuses", *list(change.values())[1:])

    def book(self, transfers: list[dict]) -> list[tuple]:
        outcomes = []
        for row in transfers:
            signed_amt = row["operation_amt"] * (
                1 if row["operation_code"] == "REPLENISHMENT" else -1
            )
            account = self.accounts.get(row["account_id"])
            operation_id = None
            if account is None or account["balance_amt"] + signed_amt >= 0:
                operation_id = self._insert("transfers", *list(row.values())[1:])
                if account:
                    account["balance_amt"] += signed_amt
            outcome = "REJECTED_CHECK" if operation_id is None else "BOOKED"
            balance_after = account and account["balance_amt"]
            outcomes.append(
                (
                    row["feed_id"],
                    row["account_id"],
                    signed_amt,
                    outcome,
                    balance_after,
                    operation_id,
                )
            )
        return outcomes

    def decide(self, order: dict) -> tuple:
        """Return ``(account_id, required_amt, decision, balance_after, frozen_after)``, freezing funds if the order is admitted."""
        account, sibling, fee_factor = self._parties(order)
        if account is None:
            return order["account_id"], None, "DENIED", None, None
        is_buy = order["order_type_code"] == "BUY"
        required_amt = fee_factor and product(
            order["order_amt"], fee_factor, order["price_rate"] if is_buy else 1
        )
        if (
            required_amt is None
            or sibling is None
            or required_amt > (sibling if is_buy else account)["balance_amt"]
        ):
            decision = "DENIED"
        elif required_amt > account["balance_amt"]:
            decision = "REJECTED_CHECK"
        else:
            decision = "ACTIVE"
            account["balance_amt"] -= required_amt
            account["frozen_balance_amt"] += required_amt
        return (
            order["account_id"],
            required_amt,
            decision,
            account["balance_amt"],
            account["frozen_balance_amt"],
        )

    def accept(self, order: dict) -> int:
        order_id = self._insert("spot_orders", *list(order.values())[1:])
        self._insert(
            "order_statuses", order_id, "PENDING", order["order_dttm"], OPEN_END_DATE
        )
        return order_id

    def admit_pending(self) -> list[tuple]:
        decisions = []
        for order_id, order in sorted(self.orders.items()):
            if self._code(order) == "PENDING" and order_id not in self.refused:
                decisions.append((order_id, *self.decide(order)))
                self._answer(order_id, decisions[-1][3])
        return decisions

    def admit_arrivals(self, incoming_orders: list[dict]) -> list[tuple]:
        statuses = []
        for order in incoming_orders:
            if (decision := self.decide(order)[2]) != "REJECTED_CHECK":
                self._answer(order_id := self.accept(order), decision)
                for status_id, *rest in (
                    row.values() for row in self.histories["order_statuses"][order_id]
                ):
                    statuses.append((status_id, order["feed_id"], *rest))
        return statuses

    def resting(self, order_ids: list[int] | None = None) -> list[dict]:
        traded_ids = {
            trade[side]
            for trade in self.tables["trades"].values()
            for side in ("order_a_id", "order_b_id")
        }
        orders = []
        for order_id in order_ids or sorted(self.orders):
            order = self.orders[order_id]
            pair = (
                self.accounts.get(order["account_id"], {}).get("currency_id"),
                order["order_currency_id"],
            )
            side = order["order_type_code"]
            is_matchable = None not in pair and side in ("BUY", "SELL")
            if (
                is_matchable
                and self._code(order) == "ACTIVE"
                and order_id not in traded_ids
            ):
                orders.append({**order, "pair": pair if side == "BUY" else pair[::-1]})
        return orders

    def match_in_rounds(self, max_rounds: int) -> list[tuple]:
        """Return ``(order_a_id, order_b_id, round_no, buy_price, sell_price, transaction_dttm)`` for each trade."""
        orders_by_pair = defaultdict(list)
        for order in sorted(self.resting(), key=_priority):
            orders_by_pair[order["pair"]].append(order)
        trades = []
        for orders in orders_by_pair.values():
            for round_no in range(1, max_rounds + 1):
                best_match = next(
                    (
                        (buy, sell)
                        for buy in orders
                        for sell in orders
                        if _orders_cross(buy, sell)
                    ),
                    None,
                )
                if best_match is None:
                    break
                orders = [order for order in orders if order not in best_match]
                buy_id, sell_id, *rest = _make_trade(*best_match)
                trades.append((buy_id, sell_id, round_no, *rest))
        return trades

    def match_on_arrival(self) -> list[tuple]:
        return _match_sequentially(self.resting(), [])

    def record(self, matches: list[tuple]) -> list[int]:
        return [
            self._insert("trades", match[0], match[1], match[-1])
            for match in sorted(matches)
        ]

    def settle(self, transaction_ids: list[int] | None = None) -> None:
        statuses = self.tables["order_statuses"].values()
        completed_ids = {
            row["order_id"]
            for row in statuses
            if row["order_status_code"] == "COMPLETED"
        } - {None}
        for key in sorted(
            self.tables["trades"] if transaction_ids is None else transaction_ids
        ):
            if not completed_ids.intersection(
                self.tables["trades"][key][side]
                for side in ("order_a_id", "order_b_id")
            ):
                self._settle_trade(key)

    def close(
        self, statuses: list[dict], transfers: list[dict], orders: list[dict]
    ) -> None:
        self.merge_statuses(statuses)
        self.book(transfers)
        for order in orders:
            self.accept(order)
        self.admit_pending()
        self.record(self.match_in_rounds(len(self.orders)))
        self.settle()

    def trade_in_turn(
        self, statuses: list[dict], transfers: list[dict], orders: list[dict]
    ) -> None:
        """Process events sequentially, settling each trade before the next event."""
        resting_orders = self.resting()
        feeds = (statuses, transfers, orders)
        events = [
            (row["feed_id"], feed_index, row)
            for feed_index, rows in enumerate(feeds)
            for row in rows
        ]
        for _, feed_index, row in sorted(events):
            if feed_index < 2:
                (self.merge_statuses, self.book)[feed_index]([row])
            elif self.admit_arrivals([row]):
                for key in self.record(
                    _match_sequentially(
                        self.resting([self.last_keys["spot_orders"]]), resting_orders
                    )
                ):
                    self._settle_trade(key)

    def _settle_trade(self, transaction_id: int) -> None:
        _, *order_ids, trade_time = self.tables["trades"][transaction_id].values()
        parties = [self._parties(self.orders.get(order_id)) for order_id in order_ids]
        if any(account and fee_factor is None for account, _, fee_factor in parties):
            return
        for order_id in order_ids:
            self._close("order_statuses", order_id, trade_time)
        for order_id, (account, sibling, fee_factor), is_buyer in zip(
            order_ids, parties, (True, False)
        ):
            self._insert(
                "order_statuses", order_id, "COMPLETED", trade_time, OPEN_END_DATE
            )
            if account:
                amount = self.orders[order_id]["order_amt"]
                price = self.orders[order_id]["price_rate"]
                account["frozen_balance_amt"] -= product(
                    product(amount, fee_factor), price if is_buyer else 1
                )
                if sibling:
                    sibling["balance_amt"] += product(amount, 1 if is_buyer else price)

    def _index(self, name: str, row: dict) -> None:
        if (
            name in self.histories
            and (entity_id := row[TABLES[name].columns[1]]) is not None
        ):
            self.histories[name][entity_id].append(row)

    def _insert(self, name: str, *values) -> int:
        key = self.last_keys[name] = self.last_keys[name] + 1
        self.tables[name][key] = dict(
            zip(TABLES[name].columns, (key, *values), strict=True)
        )
        self._index(name, self.tables[name][key])
        return key

    def _current(self, name: str, entity_id: int | None) -> dict:
        return next(
            (
                row
                for row in reversed(self.histories[name][entity_id])
                if row["valid_to"] == OPEN_END_DATE
            ),
            {},
        )

    def _close(self, name: str, entity_id: int | None, valid_to: datetime) -> None:
        for row in self.histories[name][entity_id]:
            if row["valid_to"] == OPEN_END_DATE:
                row["valid_to"] = valid_to

    def _code(self, order: dict) -> str | None:
        return self._current("order_statuses", order["order_id"]).get(
            "order_status_code"
        )

    def _answer(self, order_id: int, decision: str) -> None:
        if decision == "REJECTED_CHECK":
            self.refused.add(order_id)
            return
        pending = self._current("order_statuses", order_id)
        pending["valid_to"] = pending["valid_from"] + timedelta(seconds=5)
        self._insert(
            "order_statuses", order_id, decision, pending["valid_to"], OPEN_END_DATE
        )

    def _parties(
        self, order: dict | None
    ) -> tuple[dict | None, dict | None, Decimal | None]:
        """Return the order's account, the client's account in the order currency, and the fee factor (1 + current fee rate)."""
        account = order and self.accounts.get(order["account_id"])
        if not account:
            return None, None, None
        tier = self.tables["fee_rates"].get(
            self._current("client_statuses", account["client_id"]).get("status_code")
        )
        fee_factor = (
            tier
            and 1
            + _DECIMAL_CONTEXT.quantize(
                Decimal(repr(tier["fee_rate"])), Decimal("1e-4")
            )
            / 100
        )
        return (
            account,
            self.siblings.get((account["client_id"], order["order_currency_id"])),
            fee_factor,
        )


def _match_sequentially(
    incoming_orders: list[dict], resting_orders: list[dict]
) -> list[tuple]:
    trades = []
    for order in incoming_orders:
        if candidates := [
            other
            for other in resting_orders
            if _orders_cross(order, other) or _orders_cross(other, order)
        ]:
            resting_orders.remove(best_match := min(candidates, key=_priority))
            trades.append(
                _make_trade(order, best_match)
                if _orders_cross(order, best_match)
                else _make_trade(best_match, order)
            )
        else:
            resting_orders.append(order)
    return trades


def _priority(order: dict) -> tuple:
    price_key = (
        -order["price_rate"]
        if order["order_type_code"] == "BUY"
        else order["price_rate"]
    )
    return price_key, order["order_dttm"], order["order_id"]


def _orders_cross(buy: dict, sell: dict) -> bool:
    same_book = buy["order_amt"] == sell["order_amt"] and buy["pair"] == sell["pair"]
    is_compatible = same_book and (buy["order_type_code"], sell["order_type_code"]) == (
        "BUY",
        "SELL",
    )
    return is_compatible and buy["price_rate"] >= sell["price_rate"]


def _make_trade(buy: dict, sell: dict) -> tuple:
    trade_time = max(buy["order_dttm"], sell["order_dttm"]) + timedelta(seconds=3)
    return (
        buy["order_id"],
        sell["order_id"],
        buy["price_rate"],
        sell["price_rate"],
        trade_time,
    )
