"""Edge-case test data: colliding ids, tied timestamps, boundary time gaps and malformed records.

All messages, including the deliberately corrupted ones, are synthetic.
"""

import json
import random
from pathlib import Path

from tallyhouse.operators.routing import (
    COUPON_ORDERED_CONDITION,
    COUPON_SPENT_CONDITION,
)
from tallyhouse.sources.inputs import CHANGE_TOPIC, LINE_TOPIC, LOG_TOPIC
from tests.support.shop import SECONDS_PER_DAY, BASE_EPOCH_SECONDS, Shop, clock

_PHRASES = (
    "手机壳云青",
    "ACME 手机 acme",
    "Ａé云青x9",
    "",
    "  ",
    "壳云手机壳壳云😀手",
    "İK" + "手机" * 40,
    None,
)
_AMOUNTS = ("10.00", "10.00", "0.005", "7", "-3.50", "12.3450", "", "n/a", None)
_FREE_TEXTS = (
    'a,"b"\\',
    " two\nlines\r\n ",
    "",
    "bootstrap-insert",
    '""',
    "#云\t",
    "\r",
    None,
)
_STATUSES = ("1001", "1002", "1003", "1003", "1004", "1005", "1005", "1006", None)


class _MessageGenerator:
    def __init__(self, shop: Shop, seed: int):
        self.shop = shop
        self.random = random.Random(seed)
        self.arrival = SECONDS_PER_DAY / 3
        self.sent = {LOG_TOPIC: [], CHANGE_TOPIC: [], LINE_TOPIC: []}

    def pick(self, *options):
        return self.random.choice(options)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def some_id(self, max_id: int):
        number = self.random.randint(1, max_id)
        return self.pick(
            number,
            number,
            number,
            str(number),
            str(number),
            f"0{number}" if number == 1 else number,
        )

    def second(self) -> int:
        return self.pick(
            0,
            0,
            0,
            SECONDS_PER_DAY - 5,
            7 * SECONDS_PER_DAY,
            9 * SECONDS_PER_DAY,
            17 * SECONDS_PER_DAY,
        ) + self.pick(0, 0, 1, 5, 6, 10, 60, 1800, 1811, 1820)

    def thinned(self, record: dict) -> dict:
        """Return a copy of the record with a few fields randomly dropped or set to null."""
        retained_fields = {
            name: value for name, value in record.items() if not self.sometimes(0.03)
        }
        return {
            name: None if self.sometimes(0.03) else value
            for name, value in retained_fields.items()
        }

    def send(self, topic: str, record: dict, key: str | None = None) -> None:
        if self.sometimes(0.03):
            record = {**record, "ts": self.pick(str(record.get("ts")), 1.5, True, [1])}
        payload = json.dumps(
            record, ensure_ascii=self.sometimes(0.5), indent=self.pick(None, None, 1)
        )
        if self.sometimes(0.05):
            payload = payload.replace("_", "\\u005f")
        if self.sometimes(0.06):
            payload = self.pick(
                None,
                "",
                "null",
                "7",
                f"[{payload}]",
                payload[:-1],
                payload + "}",
                payload + payload,
                f'{payload},"x":1',
            )
        if self.sent[topic] and self.sometimes(0.1):
            key, payload = self.pick(*self.sent[topic][-30:])
        self.arrival += self.pick(0, 0, 0.001, 1, 30, 300)
        self.sent[topic].append((key, payload))
        self.shop.send(topic, payload, key, self.arrival)

    def log(self) -> None:
        ts = (BASE_EPOCH_SECONDS + self.second()) * 1000 + self.pick(0, 0, 1, 999, 3000)
        common = {
            "mid": self.pick(
                "mid_00000000", "mid_00000000", "a", "A", "", 7, "7", *"bcdefgh"
            ),
            "uid": self.pick(None, self.some_id(25)),
            "vc": self.pick("v1", "v2"),
            "ch": self.pick("web", "Web", "store"),
            "ar": self.pick("100", 100),
            "is_new": self.pick("1", "1", 1, "0", "yes"),
        }
        product_page = {
            "page_id": "good_detail",
            "item": self.some_id(14),
            "item_type": self.pick(*["sku_id"] * 5, "sku_ids"),
        }
        search_page = {
            "page_id": "good_list",
            "item": self.pick(*_PHRASES),
            "item_type": "keyword",
        }
        page = {
            **self.pick(product_page, product_page, search_page, {"page_id": "home"}),
            "last_page_id": self.pick(None, "", "login", "search", "home", "Home"),
            "during_time": self.pick(0, 5, 70, 3_000_000_000, -1, "12", 1.5),
        }
        display = {
            "display_type": "ad",
            "item": self.some_id(14),
            "item_type": "sku_id",
            "pos_id": self.some_id(2),
            "order": 1,
        }
        action = {
            "action_id": "cart_add",
            "item": "2",
            "item_type": "sku_id",
            "ts": ts + 40,
        }
        optional_sections = {
            "start": self.pick(
                {},
                {"entry": "icon", "loading_time": self.pick(10, 25, "slow")},
                "no launch",
            ),
            "err": self.pick(
                {}, {"error_code": self.pick(1, 2, 10), "msg": '{"ts":"5"}'}, 404
            ),
            "displays": self.pick(
                [],
                [display, display],
                [self.thinned(display), 5, None, display],
                {"not": "a list"},
            ),
            "actions": [self.thinned(action), action],
        }
        record = {
            name: value
            for name, value in optional_sections.items()
            if self.sometimes(0.25)
        }
        record |= {
            "common": self.thinned(common),
            "page": self.pick(*[self.thinned(page)] * 20, {}, [], ""),
            "ts": ts,
        }
        self.send(LOG_TOPIC, self.thinned(record))

    def row(self, offset_seconds: int) -> tuple[str, dict, dict]:
        """Return the table name, row data and old values for a random CDC event."""
        pick, amount = self.pick, self.pick(*_AMOUNTS)
        time = pick(
            clock(offset_seconds),
            clock(offset_seconds),
            "0000-00-00 00:00:00",
            "2024-02-30 10:00:00",
            "soon",
        )
        ids = {
            "id": self.some_id(60),
            "order_id": self.some_id(12),
            "user_id": self.some_id(6),
            "sku_id": self.some_id(5),
        }
        quantity = {
            "sku_num": pick(1, 2, "3", 6, "many", 2.5),
            "source_type": pick("2401", 2401, "2402", "2409"),
        }
        payment = {
            "payment_type": pick("1101", "1101", "1109"),
            "total_amount": amount,
            "callback_time": time,
        }
        refund = {"refund_status": pick("0705", "0705", 705)}
        old_refund = {"refund_status": "0701"}
        order = {
            **ids,
            "id": ids["order_id"],
            "province_id": self.some_id(4),
            "total_amount": amount,
        }
        order |= {"order_status": pick(*_STATUSES), "operate_time": time}
        order_line = {
            **ids,
            **quantity,
            "order_price": pick(*_AMOUNTS),
            "split_total_amount": amount,
            "create_time": time,
        }
        refund_request = {
            **ids,
            **refund,
            "refund_type": "1501",
            "refund_reason_type": pick("1301", "2402", "1309"),
        }
        refund_request |= {
            "refund_reason_txt": pick(*_FREE_TEXTS),
            "refund_num": pick(1, 2),
            "refund_amount": amount,
        }
        product = {
            "id": self.some_id(5),
            "sku_name": pick("kettle", None),
            "tm_id": pick(1, 2),
            "price": pick("120.00", "120.0"),
        }
        create_time = pick(
            time,
            (BASE_EPOCH_SECONDS + offset_seconds) * 1000 + 7,
            "1969-12-31 23:59:58",
            "0",
        )
        return pick(
            *[("order_info", order, {"order_status": "1001"})] * 5,
            *[("order_detail", order_line, {})] * 2,
            *[("order_refund_info", refund_request, old_refund)] * 2,
            ("order_info", {**order, "id": self.some_id(40)}, {"operate_time": None}),
            (
                "order_detail_activity",
                {"order_detail_id": ids["id"], "activity_id": self.some_id(9)},
                {},
            ),
            (
                "order_detail_coupon",
                {"order_detail_id": ids["id"], "coupon_id": self.some_id(9)},
                {},
            ),
            (
                "cart_info",
                {**ids, **quantity, "cart_price": amount},
                {"sku_num": pick(1, 2, "few")},
            ),
            (
                "payment_info",
                {**ids, **payment},
                {pick("callback_time", "trade_no"): pick(None, time)},
            ),
            ("refund_payment", {**ids, **payment, **refund}, old_refund),
            (
                "coupon_use",
                {**ids, "coupon_id": 1, "coupon_status": pick(1402, 1403)},
                {"coupon_status": pick(1401, 1402)},
            ),
            (
                pick("favor_info", "comment_info"),
                {**ids, "appraise": pick("1201", "1202"), "Note": pick(*_FREE_TEXTS)},
                {},
            ),
            ("user_info", {"id": self.some_id(25), "create_time": create_time}, {}),
            ("sku_info", product, {}),
            (
                "base_trademark",
                {"id": self.some_id(3), "tm_name": pick("Acme", "Zenith")},
                {},
            ),
        )

    def change(self) -> None:
        offset_seconds = self.pick(self.second(), self.pick(0, 1, 5, 6))
        table, data, old = self.row(offset_seconds)
        change_type = self.pick(
            *["insert"] * 8,
            *["update"] * 7,
            "delete",
            "bootstrap-insert",
            "bootstrap-update",
            "bootstrap-start",
        )
        change = {
            "database": self.pick(*["shop"] * 30, "Shop"),
            "table": table,
            "type": change_type,
            "ts": BASE_EPOCH_SECONDS + offset_seconds,
            "data": self.pick(*[self.thinned(data)] * 30, {}, [data]),
            "old": self.thinned(old),
        }
        self.send(CHANGE_TOPIC, self.thinned(change) if self.sometimes(0.3) else change)

    def story(self, order_id: int) -> None:
        """Send an order's CDC events from placement to refund, straddling the time bounds and partly out of order."""
        start, pick = self.second(), self.pick
        row = {
            **dict.fromkeys(("id", "order_id", "order_detail_id"), order_id),
            **dict.fromkeys(
                ("total_amount", "order_price", "split_total_amount"),
                pick("10.00", "2.50"),
            ),
            **dict.fromkeys(
                ("sku_num", "refund_num", "province_id", "activity_id"), pick(1, 2)
            ),
            **{
                "user_id": self.some_id(25),
                "sku_id": self.some_id(5),
                "refund_status": "0705",
            },
            **{
                "source_type": "2401",
                "payment_type": "1101",
                "refund_type": "1501",
                "refund_reason_type": "1301",
            },
        }
        steps = [
            (pick(0, 0, -5, 5, 6), "order_info", "insert", "1001"),
            (0, "order_detail", "insert", None),
            (pick(-6, -5, 5, 6), "order_detail_activity", "insert", None),
            (pick(-1, 1800, 1801, 1820, 1821), "payment_info", "insert", None),
            (pick(1810, 1811), "order_info", "update", "1003"),
            (SECONDS_PER_DAY, "order_refund_info", "insert", None),
            (SECONDS_PER_DAY + pick(-5, 5, 6), "order_info", "update", "1005"),
            *(
                (3 * SECONDS_PER_DAY, table, "update", "1006")
                for table in ("refund_payment", "order_refund_info", "order_info")
            ),
        ]
        old = {"order_status": "1001", "refund_status": "0701"}
        for _, (offset_seconds, table, change_type, status) in sorted(
            enumerate(steps), key=lambda step: step[0] + pick(0, 0, 1.5)
        ):
            change = {
                "database": "shop",
                "table": table,
                "type": change_type,
                "ts": BASE_EPOCH_SECONDS + start + offset_seconds,
            }
            self.send(
                CHANGE_TOPIC,
                {**change, "data": {**row, "order_status": status}, "old": old},
            )

    def version(self) -> None:
        amount_fields = (
            "split_original_amount",
            "split_activity_amount",
            "split_coupon_amount",
            "split_total_amount",
        )
        max_ids = {
            "id": 9,
            "order_id": 15,
            "user_id": 8,
            "sku_id": 6,
            "province_id": 4,
            "activity_id": 2,
            "coupon_id": 2,
        }
        version = {name: str(self.some_id(max_id)) for name, max_id in max_ids.items()}
        version |= {name: self.pick(*_AMOUNTS) for name in amount_fields}
        version |= {
            "sku_num": self.pick("1", "2", "n/a"),
            "ts": BASE_EPOCH_SECONDS + self.second(),
        }
        self.send(
            LINE_TOPIC,
            self.thinned(version),
            self.pick("hot", str(self.some_id(90)), str(self.some_id(90))),
        )


def _add_rules(shop: Shop) -> None:
    one_day = SECONDS_PER_DAY
    two_days = 2 * SECONDS_PER_DAY
    shop.rule(
        "r", "sku_info", "ALL", "dim_sku_info", "dim", "id,sku_name,tm_id", None, "hint"
    )
    shop.rule("r", "base_trademark", "ALL", "dim_base_trademark", "dim", "id,tm_name")
    shop.rule(
        "r",
        "comment_info",
        "ALL",
        "../_odd name",
        "dim",
        "Note,note, id,a.b,part,_pk",
        "sku_id",
    )
    shop.rule("r", "favor_info", "insert", "dim_favor", "dim", "id")
    shop.rule("r", "nothing", "ALL", "dim_empty", "dim", "id")
    shop.rule("r")
    shop.rule(
        "r", "favor_info", "insert", "dwd_favor", "dwd", "id,id, user_id,Note,absent"
    )
    shop.rule("r", "comment_info", "insert", "dwd/评论", "dwd", "id,Note", None, "")
    shop.rule("r", "user_info", "insert", None, "dwd", "id")
    shop.rule("r", "user_info", "update", "dwd_no_columns", "dwd", None)
    shop.rule("r", "coupon_use", "update", "dwd_coupon_other", "dwd", "id")
    shop.rule(
        "r",
        "coupon_use",
        "update",
        "dwd_coupon_order",
        "dwd",
        "id",
        None,
        COUPON_ORDERED_CONDITION,
    )
    shop.rule(
        "c",
        "coupon_use",
        "update",
        "dwd_coupon_pay",
        "dwd",
        "id",
        None,
        COUPON_SPENT_CONDITION,
        at=one_day,
    )
    shop.rule(
        "u",
        "sku_info",
        "ALL",
        "dim_sku_info",
        "dim",
        "id,tm_id",
        "id",
        "other hint",
        at=two_days,
    )
    shop.rule(
        "u",
        "sku_info",
        "ALL",
        "dim_sku_info",
        "dim",
        "id,price,tm_id,weight",
        at=one_day,
    )
    shop.rule("d", "favor_info", "insert", "dwd_favor", "dwd", "id", at=one_day)
    shop.rule(
        "c", "favor_info", "insert", "dwd_favor_again", "dwd", "sku_id", at=two_days
    )
    shop.rule("d", "spu_info", "ALL", "dim_spu_info", "dim", "id", at=one_day)
    shop.rule("c", "spu_info", "ALL", "dim_spu_info", "dim", "spu_name,id", at=two_days)
    shop.rule("d", "gone", "ALL", "dim_never_there", "dim", "id", at=two_days)


def make_edge_case_shop(base_dir: Path, seed: int = 1, size: int = 700) -> Shop:
    """Build a shop with edge-case messages queued but not yet delivered."""
    shop = Shop(base_dir)
    _add_rules(shop)
    generator = _MessageGenerator(shop, seed)
    for step in range(size):
        if step % 15 == 0:
            generator.story(order_id=1000 + step)
        for send in (
            generator.log,
            generator.change,
            generator.change,
            generator.version,
        ):
            send()
    return shop
