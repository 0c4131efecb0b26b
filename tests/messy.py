"""Generate small synthetic test datasets that satisfy only primary key and NOT NULL constraints.

The data includes null and orphaned foreign keys, sparse IDs that exceed 32 bits, tied timestamps and prices,
overlapping and inverted intervals, invalid codes and insufficient funds. It is also skewed: a single client,
order and wallet account for a third of the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.tables import OPEN_END_DATE

_TEXTS = [
    "",
    "a",
    "abcd",
    "abcde",
    " padded ",
    'say "hi", ok',
    "line\nbreak",
    "ééé",
    "𝒜𝒜𝒜𝒜𝒜",
    "\\N",
]
_EMAILS = [
    "",
    "@",
    "ab@x.test",
    "abcdefg@x.test",
    "no-at-sign",
    "two@at@signs.test",
    "𝒜𝒜𝒜𝒜𝒜@x.test",
]
_BAD_NUMBERS = [
    None,
    "",
    "NaN",
    "0,5",
    "1000",
    "999.9999999999995",
    "1e3",
    "0",
    "-0.5",
    "4e-13",
    "1 0",
]
_BAD_TIMES = [
    None,
    "",
    "31-06-2019",
    "07-23-2019",
    "03-07-2019 24:00:00",
    "03-07-19",
    "2019-07-03T10:00:00",
]


class _MessyValueGenerator(Random):
    def ids(self, count: int) -> list[int]:
        small_ids = self.sample(range(1, 3 * count), count // 2)
        return sorted(
            small_ids + self.sample(range(2**33, 2**40), count - len(small_ids))
        )

    def link(self, ids: list[int], hot: float = 0.0) -> int | None:
        draw = self.random()
        if draw < 0.04:
            return self.choice([None, -1])
        return ids[0] if draw < 0.04 + hot else self.choice(ids)

    def rarely(self, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < 0.04 else default

    def amount(self, upper_bound: int) -> Decimal:
        return Decimal(self.randrange(1, upper_bound * 10**12)).scaleb(-12)

    def time(self) -> datetime:
        if self.random() < 0.6:
            return datetime(2019, 7, 1, 12) + timedelta(minutes=5 * self.randrange(14))
        return datetime(2019, 6, 30) + timedelta(hours=self.randrange(75))

    def interval(self) -> tuple[datetime, datetime]:
        return self.choice([datetime(2019, 6, 1), self.time()]), self.choice(
            [OPEN_END_DATE, OPEN_END_DATE, self.time()]
        )

    def number_text(self, value: Decimal) -> str | None:
        return self.rarely(
            _BAD_NUMBERS,
            self.choice(
                [f"{value:f}", f" {value:+f} ", f"{value:e}", f"{value:.12f}5"]
            ),
        )

    def time_text(self, time: datetime) -> str | None:
        unpadded = f"{time.day}-{time.month}-{time.year} {time.hour}:{time.minute}:{time.second}"
        return self.rarely(
            _BAD_TIMES,
            self.choice(
                [f"{time:%d-%m-%Y %H:%M:%S}", f" {time} ", unpadded, f"{time}.4"]
            ),
        )


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _MessyValueGenerator(seed)
    clients = rng.ids(24)
    currencies = [11, 2, 2**35, 4, 5]
    tiers = [1, 2, 3, 2**34]
    account_ids = rng.ids(130)
    order_ids = rng.ids(600)
    holdings = [
        (client, currency)
        for client in clients[:-2]
        for currency in currencies
        if rng.random() < 0.93
    ]
    holdings += [
        (rng.link(clients), rng.link(currencies)) for _ in account_ids[len(holdings) :]
    ]
    trading_accounts = [
        account
        for account, (_, currency) in zip(account_ids, holdings)
        if currency in currencies[:4]
    ]

    def make_order_fields() -> tuple:
        side = rng.rarely(["Buy", "HOLD IT"], rng.choice(["BUY", "SELL"]))
        price = rng.choice(
            [Decimal("0.5"), Decimal("1.5"), rng.amount(2), rng.amount(2)]
        )
        if rng.random() < 0.4:
            account, currency = (
                (account_ids[1], currencies[0])
                if side == "BUY"
                else (account_ids[0], currencies[1])
            )
            return account, side, Decimal("0.25"), currency, price
        amount = rng.choice(
            [Decimal("0.25"), Decimal("0.25"), Decimal("0.333333333333"), rng.amount(9)]
        )
        return (
            rng.link(trading_accounts),
            side,
            amount,
            rng.link(currencies[:4], hot=0.3),
            price,
        )

    def make_transfer_fields() -> tuple:
        code = rng.rarely(
            ["withdrawal", "REPLENISHMENTS"],
            rng.choice(["REPLENISHMENT", "WITHDRAWAL", "WITHDRAWAL"]),
        )
        wallet = rng.rarely(["", "W0", "w" * 101], f"w{rng.randrange(4000)}")
        account = rng.link(account_ids, hot=0.33)
        return (
            account,
            code,
            rng.rarely([Decimal(0), -rng.amount(2)], rng.amount(3)),
            wallet,
        )

    def make_status_fields() -> tuple:
        return (
            rng.link(clients, hot=0.33),
            rng.random() < 0.9,
            rng.random() < 0.12,
            rng.link(tiers),
        )

    def make_order_feed_row(feed_id: int) -> tuple:
        account, side, amount, currency, price = make_order_fields()
        timestamps = rng.time_text(rng.time()), rng.choice(
            [None, rng.time_text(rng.time())]
        )
        side = rng.rarely([None], side)
        return (
            feed_id,
            account,
            side,
            rng.number_text(amount),
            currency,
            rng.number_text(price),
            *timestamps,
        )

    def make_transfer_feed_row(feed_id: int) -> tuple:
        account, code, amount, wallet = make_transfer_fields()
        amount = rng.number_text(amount)
        wallet = rng.rarely([None], wallet)
        return feed_id, account, code, amount, wallet, rng.time_text(rng.time())

    def make_status_feed_row(feed_id: int) -> tuple:
        client, verified, frozen, tier = make_status_fields()
        start = rng.rarely([OPEN_END_DATE], rng.time())
        end = rng.rarely([rng.time()], OPEN_END_DATE)
        return (
            feed_id,
            client,
            rng.rarely([None], verified),
            frozen,
            tier,
            rng.time_text(start),
            rng.time_text(end),
        )

    def make_trade_row(transaction_id: int) -> tuple:
        buy_id = rng.link(order_ids[:250], hot=0.2)
        sell_id = rng.link(order_ids[:250], hot=0.2)
        return transaction_id, buy_id, rng.rarely([buy_id], sell_id), rng.time()

    def make_order_status_row(status_id: int) -> tuple:
        order_id = rng.link(order_ids, hot=0.05)
        codes = (
            ["ACTIVE"] * 7
            + ["PENDING"] * 4
            + ["DENIED"]
            + ["COMPLETED"] * (order_id != order_ids[0])
        )
        return (
            status_id,
            order_id,
            rng.rarely(["active"], rng.choice(codes)),
            *rng.interval(),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    def random_text() -> str:
        return rng.choice(_TEXTS)

    def make_trader_row(client_id: int) -> tuple:
        names = (random_text(), random_text())
        phone = rng.choice([None, random_text()])
        return (
            client_id,
            *names,
            phone,
            rng.choice(_EMAILS),
            rng.choice(["XA", "xa"]),
            random_text(),
            random_text(),
        )

    def random_balance() -> Decimal:
        return rng.rarely(
            [Decimal("999.9")], rng.amount(12) if rng.random() < 0.8 else Decimal(0)
        )

    tables = {
        "traders": [make_trader_row(n) for n in clients],
        "currencies": [
            (n, f"{code} coin", code)
            for n, code in zip(currencies, ["btc", "ltc", "eth", "bch", "BTC"])
        ],
        "fee_rates": list(
            zip(tiers, ["LOW", "MID", "PLATINUM", "FREE"], [0.3, 0.145, 0.03755, 0.0])
        ),
        "accounts": [
            (
                n,
                client,
                random_text(),
                currency,
                Decimal(6) if client == clients[0] else random_balance(),
                random_balance(),
            )
            for n, (client, currency) in zip(account_ids, holdings)
        ],
        "client_statuses": [
            (n, *make_status_fields(), *rng.interval()) for n in rng.ids(110)
        ],
        "transfers": [(n, *make_transfer_fields(), rng.time()) for n in rng.ids(400)],
        "spot_orders": [
            (n, *make_order_fields(), rng.time(), rng.choice([None, rng.time()]))
            for n in order_ids
        ],
        "order_statuses": [make_order_status_row(n) for n in rng.ids(1800)],
        "trades": [make_trade_row(n) for n in rng.ids(150)],
        "order_feed": add_duplicates([make_order_feed_row(n) for n in rng.ids(200)]),
        "transfer_feed": add_duplicates(
            [make_transfer_feed_row(n) for n in rng.ids(200)]
        ),
        "status_feed": add_duplicates([make_status_feed_row(n) for n in rng.ids(100)]),
    }
    for name in ("transfers", "spot_orders", "trades"):
        tables[name].append((2**41, *tables[name][-1][1:]))
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
