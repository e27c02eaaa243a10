"""Small synthetic shop tables that cover the edge cases their declared constraints allow.

Values have low cardinality, so ties, duplicates and boundary values are common, and one hot key
accounts for at least a third of each table. The malformed text is intentional.
"""

import json
import random
from datetime import datetime, timedelta

from rowtide.plans.shop import TABLES
from tests.support import (
    DST_GAP_TIME,
    TOPIC,
    make_row_change,
    make_envelope,
    message,
    make_product,
    write_parquet_file,
)

BASE_TIMESTAMPS = (
    *(DST_GAP_TIME, DST_GAP_TIME),
    *(datetime(2024, 3, 1), datetime(2024, 4, 15), datetime(1969, 12, 31, 23)),
)
TIME_DELTAS_SECONDS = (
    0,
    0,
    1,
    -1,
    59,
    60,
    1800,
    1801,
    3600,
    3601,
    86399,
    86400,
    86401,
    604800,
    604801,
)
USERS = (1, 1, 1, 1, 2, 3, -4, 2**40)
PRODUCTS = (1, 1, 1, 2, 3, 4, 5, 6, 99)
TYPES = (*["view", "add_to_cart", "purchase"] * 4, "View", "purchase ", "")
NAMES = ("lamp", "lamp", "Lamp ", "", 'a "b"\t\\ {c}: 😀', "123")
PRICES = (2.5, 2.5, 19.99, 0.125, -0.125, 0.0, 1.005)
TABLE_NAMES = (
    *[("shop", "user_activity_log")] * 9,
    ("Shop", "User_Activity_Log"),
    ("shop", "user_activity_log_2"),
    ("shop", "user_activity_log_old"),
    ("shop\n", "user_activity_log"),
)
LOG_FILE_NUMBERS = (999_998, 999_999, 1_000_000)
EPOCH = datetime(1970, 1, 1)


class EdgeCaseShopGenerator:
    """Generates random rows for each table in ``TABLES`` using the method of the same name."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, output_dir) -> None:
        for name, schema in TABLES.items():
            rows = getattr(self, name)()
            self.random.shuffle(rows)
            write_parquet_file(output_dir / f"{name}.parquet", schema, rows)

    def sometimes(self, probability=0.1):
        return self.random.random() < probability

    def or_null(self, value):
        return None if self.sometimes(0.06) else value

    def time(self):
        return self.pick(BASE_TIMESTAMPS) + timedelta(
            seconds=self.pick(TIME_DELTAS_SECONDS)
        )

    def precise_time(self):
        return self.time() + timedelta(microseconds=self.pick((0, 0, 1, 500, 999_999)))

    def row_id(self):
        return 1 if self.sometimes(0.35) else self.random.randrange(-10, 70)

    def fields(self, nulls=False):
        values = {
            "user_id": self.pick(USERS),
            "product_id": self.pick(PRODUCTS),
            "product_name": self.pick(NAMES),
            "product_price": self.pick(PRICES),
            "event_type": self.pick(TYPES),
            "event_time": self.time(),
        }
        return {
            name: self.or_null(value) if nulls else value
            for name, value in values.items()
        }

    def position(self):
        log_file = f"binlog.{self.pick(LOG_FILE_NUMBERS):06}"
        log_pos = self.random.randrange(4, 30)
        return {
            "log_file": log_file,
            "log_pos": log_pos,
            "log_row": self.pick((0, 0, 1)),
        }

    def with_repeats(self, rows):
        return rows + self.random.sample(rows, len(rows) // 5)

    def product_catalog(self):
        return [
            make_product(1),
            make_product(2, "한" * 255, 19.99),
            make_product(3, "x" * 256, -0.125),
            make_product(4, None, float("nan")),
            make_product(5, "", 1e39),
            make_product(6, "Lamp ", None),
        ]

    def activity_inbox(self):
        return [
            {
                **self.fields(nulls=True),
                **(
                    {"event_type": "😀" * self.pick((50, 51))}
                    if self.sometimes(0.05)
                    else {}
                ),
                "action_no": action_no,
                "occurred_at": self.or_null(self.precise_time()),
                "received_at": self.precise_time(),
            }
            for action_no in self.random.sample(range(-50, 2000), 300)
        ]

    def activity_dump(self):
        limits = (str(2**63), str(-(2**63)))
        edge_case_ints = ("", "+7", " 007\t", "7.0", "٧", "1e2", *limits, "7\xa0", None)
        invalid_prices = ("1e39", "NaN", "1f", "1,5", None)
        prices = ("2.5", "2.", ".5", "-1.25E2", " 3\n", "16777217", *invalid_prices)
        timestamps = (
            *[
                f"{DST_GAP_TIME}{suffix}"
                for suffix in ("", "", ".999999999", " ", ".", "Z")
            ],
            *(
                "0001-01-01 00:00:00",
                "0000-01-01 00:00:00",
                "2023-02-29 00:00:00",
                "2024-01-01",
            ),
            *(
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "1582-10-10 12:00:00",
                None,
            ),
        )

        def random_int_string():
            return (
                self.pick(edge_case_ints) if self.sometimes(0.2) else str(self.row_id())
            )

        return [
            {
                "line_no": line_no,
                **{
                    name: random_int_string()
                    for name in ("id", "user_id", "product_id")
                },
                "product_name": self.pick((*NAMES, "한" * 255, "x" * 256, None)),
                "product_price": self.pick(prices),
                "event_type": self.pick((*TYPES, " " * 51, None)),
                "event_time": self.pick(timestamps),
            }
            for line_no in range(400)
        ]

    def user_activity_log(self):
        burst = {**self.fields(), "user_id": 3}
        records = [self.fields() for _ in range(250)] + [
            {
                **burst,
                "event_time": datetime(2024, 3, 10, 1, 59, 30)
                + timedelta(seconds=offset),
            }
            for offset in [0, 59, 60] * 15
        ]
        ids = [*self.random.sample(range(-5, 600), len(records) - 1), 2**62]
        return [{"id": row_id, **record} for row_id, record in zip(ids, records)]

    def row_changes(self):
        common_images = [None, {}, self.fields(), self.fields()]

        def random_image():
            if self.sometimes(0.6):
                return self.pick(common_images)
            return {**self.fields(nulls=True), "user_id": self.random.randrange(1, 150)}

        unique_changes = {}
        for _ in range(500):
            names = dict(zip(("db_name", "table_name"), self.pick(TABLE_NAMES)))
            row = make_row_change(
                self.row_id(), self.pick("rccuuudd"), 0, **names, **self.position()
            )
            payload = {
                "before_row": random_image(),
                "after_row": random_image(),
                "changed_at": self.time(),
            }
            unique_changes[repr(row)] = {**row, **payload}
        return self.with_repeats(list(unique_changes.values()))

    def change_messages(self):
        topics = (
            *[TOPIC] * 9,
            "shop.Shop.User_Activity_Log",
            "shop.a/b=c%41",
            "shop",
            "shopping",
        )
        rows = []
        for offset in self.random.sample(range(600), 450):
            row_id = self.row_id()
            keys = ({"id": row_id}, {"payload": {"id": row_id}}, {"id": str(row_id)})
            columns = {
                "topic": self.pick(topics),
                "partition_no": self.pick((0, 0, 1)),
                "msg_key": self.or_null(json.dumps(self.pick(keys))),
                "appended_at": self.precise_time(),
            }
            value = None if self.sometimes() else self.value(row_id)
            rows.append(message(offset, value, **columns))
        return self.with_repeats(rows)

    def value(self, row_id):
        def random_ts_ms():
            return (self.precise_time() - EPOCH) // timedelta(milliseconds=1)

        fields = {
            **self.fields(),
            "timestamp": random_ts_ms(),
            "channel": self.pick(("app", None, 5)),
        }
        op = self.pick("rccuuudd")
        pos = self.random.randrange(6, 25)
        body = make_envelope(row_id, op, pos, self.pick(LOG_FILE_NUMBERS), **fields)
        body["source"]["ts_ms"] = random_ts_ms()
        if self.sometimes(0.2):
            node = self.pick((body, body["source"], body["before"] or body["after"]))
            node[self.pick(sorted(node))] = self.pick(
                (None, "7", 7.5, 2**63, True, [1], {}, "{}")
            )
        if self.sometimes(0.4):
            body = {"schema": {"payload": 1}, "payload": self.or_null(body)}
        text = json.dumps(body, ensure_ascii=self.sometimes(0.5))
        return (
            self.pick((text[:-1], text + "}", "", "[]", "{}"))
            if self.sometimes(0.06)
            else text
        )

    def activity_replica(self):
        ops = {
            row_id: self.pick("rcud")
            for row_id in self.random.sample(range(-10, 90), 60)
        }
        return [
            {
                "id": row_id,
                "op": op,
                **self.position(),
                **({} if op == "d" else self.fields(True)),
            }
            for row_id, op in ops.items()
        ]

    def schema_history(self):
        with_channel = json.dumps(
            {"columns": [{"name": "channel", "type": "varchar(20)"}]}
        )
        schemas = (
            with_channel,
            with_channel,
            with_channel.replace("ch", "Ch"),
            with_channel[:-1],
        )
        rows = [
            {
                **dict(zip(("db_name", "table_name"), self.pick(TABLE_NAMES))),
                **self.position(),
                "log_pos": self.pick((8, 12, 20)),
                "schema_version": version,
                "schema_json": self.pick(schemas),
            }
            for version in range(14)
        ]
        return self.with_repeats(rows)

    def capture_offsets(self):
        connectors = ("shop_capture", "shop_capture", "Shop_Capture", "audit_capture")
        return [
            {
                "commit_no": commit_no,
                "connector": name,
                **self.position(),
                "saved_at": self.time(),
            }
            for commit_no, name in enumerate(connectors)
        ]

    def source_copies(self):
        names = ("user_activity_log", "user_activity_log", "User_Activity_Log")
        return [
            make_row_change(
                0,
                "r",
                20 + copy_no,
                LOG_FILE_NUMBERS[-1],
                copy_no=copy_no,
                table_name=name,
            )
            for copy_no, name in enumerate(names)
        ]

    def change_feed(self):
        changes = self.row_changes()
        changes += [{**row, "after_row": self.fields()} for row in changes[:100]]
        feed_nos = self.random.sample(range(2000), len(changes))
        return [
            {**c, "feed_no": n, "arrived_at": self.time()}
            for c, n in zip(changes, feed_nos)
        ]

    def range_reads(self):
        """Generate three read attempts for each range of ten ids."""
        return [
            {
                "read_no": read_no,
                "id_from": read_no % 10 * 10,
                "id_to": read_no % 10 * 10 + 9,
                **self.position(),
                "finished_at": None if self.sometimes(0.4) else self.time(),
            }
            for read_no in range(30)
        ]

    def range_rows(self):
        rows = [
            {"id": read_no % 10 * 10 + offset, "read_no": read_no, **self.fields()}
            for read_no in range(30)
            for offset in self.random.sample(range(10), 7)
        ]
        return self.with_repeats(rows)
