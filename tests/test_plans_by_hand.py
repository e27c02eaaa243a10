"""Test plan edge cases on small inputs against manually computed results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from rowtide.plans.registry import all_plans
from rowtide.plans.replicate import INCIDENT_START
from rowtide.plans.shop import TABLES
from tests.support import (
    DST_GAP_TIME,
    make_action,
    activity,
    make_row_change,
    make_envelope,
    make_row_image,
    message,
    make_product,
    write_parquet_file,
    values,
)

DAY, WEEK = 86_400, 604_800
LAST_SHORT_FILE = 999_999
FIRST_LONG_FILE = 1_000_000
RESTORE_POINT_MS = 1_709_251_200_000


class PlanTestCase(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list


def timestamp_after(seconds):
    return DST_GAP_TIME + timedelta(seconds=seconds)


def make_activity_log(*events):
    """Build an activity log from ``(seconds, type[, overrides])`` tuples, with IDs from 1."""
    event_types = {"v": "view", "a": "add_to_cart", "p": "purchase"}
    rows = [
        activity(
            row_id,
            event_time=timestamp_after(seconds),
            event_type=event_types.get(event_type, event_type),
        )
        | dict(*overrides)
        for row_id, (seconds, event_type, *overrides) in enumerate(events, 1)
    ]
    return {"user_activity_log": rows}


def make_user_fields(user_id):
    return {"user_id": user_id}


def make_product_fields(product_id, price=2.5):
    return {"product_id": product_id, "product_price": price}


def make_reassignment_change(
    row_id, pos, old_user_id, new_user_id, file=1, **overrides
):
    images = {
        "before_row": make_row_image(user_id=old_user_id),
        "after_row": make_row_image(user_id=new_user_id),
    }
    return make_row_change(row_id, "u", pos, file, **images, **overrides)


def make_row_changes_input(*rows):
    return {"row_changes": list(rows)}


def topic(*envelopes):
    return {
        "change_messages": [
            message(offset, envelope) for offset, envelope in enumerate(envelopes)
        ]
    }


def with_source_timestamp(timestamp_ms, envelope):
    return {**envelope, "source": {**envelope["source"], "ts_ms": timestamp_ms}}


def make_stored_row(row_id, pos, **overrides):
    return {**make_row_change(row_id, "c", pos), **activity(row_id, **overrides)}


CASES = {
    "activity_to_topic": PlanTestCase(
        {
            "user_activity_log": [activity(3), activity(9)],
            "activity_inbox": [
                make_action(1),
                make_action(2, product_id=404),
                make_action(3, user_id=8),
            ],
            "product_catalog": [make_product(1)],
        },
        "id op log_pos user_id",
        [(3, "r", 4, 7), (9, "r", 4, 7), (10, "c", 10, 7), (11, "c", 11, 8)],
    ),
    "table_as_of": PlanTestCase(
        topic(
            with_source_timestamp(
                RESTORE_POINT_MS, make_envelope(1, "u", 1, FIRST_LONG_FILE, user_id=8)
            ),
            with_source_timestamp(
                RESTORE_POINT_MS, make_envelope(1, "c", 9, LAST_SHORT_FILE)
            ),
            with_source_timestamp(
                RESTORE_POINT_MS + 1, make_envelope(1, "d", 2, FIRST_LONG_FILE)
            ),
            with_source_timestamp(0, make_envelope(2, "d", 5)),
            with_source_timestamp(1, make_envelope(2, "c", 4)),
        ),
        "id user_id",
        [(1, 8)],
    ),
    "row_history": PlanTestCase(
        make_row_changes_input(
            make_row_change(1, "c", 9, LAST_SHORT_FILE, changed_at=timestamp_after(5)),
            *[
                make_row_change(
                    1, "d", 1, FIRST_LONG_FILE, changed_at=timestamp_after(3)
                )
            ]
            * 2,
            make_row_change(1, "c", 2, FIRST_LONG_FILE, after_row=None),
        ),
        "version_no user_id valid_from valid_to is_current",
        [
            (1, 7, timestamp_after(5), timestamp_after(3), False),
            (2, None, timestamp_after(0), None, True),
        ],
    ),
    "net_changes_daily": PlanTestCase(
        make_row_changes_input(
            *(make_row_change(1, "c", 1), make_row_change(1, "d", 2)),
            *(
                make_reassignment_change(2, 1, 7, 8),
                make_reassignment_change(2, 2, 8, 7),
            ),
            *(make_row_change(3, "d", 1), make_row_change(3, "c", 2, after_row=None)),
            *(
                make_row_change(4, "c", 1),
                make_reassignment_change(4, 2, 7, 8),
                make_row_change(4, "d", 3, changed_at=timestamp_after(DAY)),
            ),
            *(
                make_row_change(5, "r", 1),
                make_row_change(6, "u", 1, before_row=None, after_row={}),
            ),
        ),
        "id net_op n_changes after_row.user_id",
        [(3, "u", 2, None), (4, "c", 2, 8), (4, "d", 1, None)],
    ),
    "deleted_rows_archive": PlanTestCase(
        make_row_changes_input(
            *(
                make_row_change(1, "c", 1, changed_at=timestamp_after(1)),
                make_row_change(1, "d", 2),
            ),
            *(make_row_change(2, "d", 3), make_row_change(20, "c", 3)),
            *(
                make_row_change(3, "d", 9, LAST_SHORT_FILE),
                make_row_change(3, "c", 1, FIRST_LONG_FILE),
            ),
            *(
                make_row_change(4, "d", 4, before_row=None),
                make_row_change(40, "c", 4, table_name="other"),
            ),
        ),
        "id user_id inserted_at",
        [(1, 7, timestamp_after(1)), (4, None, None)],
    ),
    "undo_changes": PlanTestCase(
        {
            "user_activity_log": [activity(n, user_id=9) for n in (1, 2, 3)],
            "row_changes": [
                make_reassignment_change(
                    1, 9, 5, 6, LAST_SHORT_FILE, changed_at=INCIDENT_START
                ),
                make_reassignment_change(
                    1, 1, 6, 9, FIRST_LONG_FILE, changed_at=INCIDENT_START
                ),
                make_row_change(2, "c", 1, changed_at=INCIDENT_START),
                make_reassignment_change(
                    3, 1, 5, 9, changed_at=INCIDENT_START - timedelta(seconds=1)
                ),
                make_row_change(4, "d", 1, changed_at=INCIDENT_START, before_row=None),
            ],
        },
        "id user_id restored",
        [(1, 5, True), (3, 9, False), (4, None, True)],
    ),
    "repair_replica": PlanTestCase(
        {
            "user_activity_log": [activity(n, user_id=9) for n in (1, 2, 3)],
            "activity_replica": [
                make_stored_row(1, 19),
                make_stored_row(2, 20),
                make_stored_row(4, 1),
            ],
            "row_changes": [],
            "source_copies": [
                *(make_row_change(0, "r", pos, copy_no=pos) for pos in (10, 20)),
                make_row_change(0, "r", 30, copy_no=30, db_name="Shop"),
            ],
        },
        "id op",
        [(1, "u"), (3, "c"), (4, "d")],
    ),
    "field_change_audit": PlanTestCase(
        make_row_changes_input(
            make_row_change(1, "u", 1),
            make_row_change(
                2,
                "u",
                1,
                after_row=make_row_image(product_name="lamp ", product_price=0.125),
            ),
            make_row_change(3, "u", 1, before_row=None, after_row={"event_type": ""}),
            make_row_change(4, "c", 1),
        ),
        "id changed_fields price_delta",
        [
            (1, [], 0.0),
            (2, ["product_name", "product_price"], -2.37),
            (3, ["event_type"], None),
        ],
    ),
    "bulk_statements": PlanTestCase(
        make_row_changes_input(
            *(make_row_change(n, "u", 1) for n in (1, 1, 2, 3, 4, 5)),
            make_row_change(5, "d", 1, changed_at=timestamp_after(-1)),
            *(make_row_change(n, op, 2) for n in (1, 2, 3, 4) for op in "cd"),
            *(make_row_change(n, "r", 2) for n in range(5, 12)),
        ),
        "log_pos n_ids n_inserts n_updates n_deletes started_at",
        [(1, 5, 0, 5, 1, timestamp_after(-1))],
    ),
    "capture_coverage": PlanTestCase(
        make_row_changes_input(
            *(make_row_change(1, "u", pos, db_name="SHOP") for pos in (1, 1, 2)),
            *(
                make_row_change(1, "c", 1, table_name=f"user_activity_log_{suffix}")
                for suffix in ("2", "old")
            ),
        ),
        "topic captured n_changes n_ids",
        [
            ("shop.SHOP.user_activity_log", True, 2, 1),
            ("shop.shop.user_activity_log_2", True, 1, 1),
            (None, False, 1, 1),
        ],
    ),
    "capture_backlog": PlanTestCase(
        {
            "row_changes": [
                *(make_row_change(1, "u", pos, LAST_SHORT_FILE) for pos in (5, 6, 6)),
                make_row_change(1, "u", 1, FIRST_LONG_FILE),
            ],
            "capture_offsets": [
                make_row_change(
                    0, "r", 5, LAST_SHORT_FILE, commit_no=1, connector="shop_capture"
                )
            ],
        },
        "n_pending oldest_log_file",
        [(2, "binlog.999999")],
    ),
    "change_chain_breaks": PlanTestCase(
        make_row_changes_input(
            *(
                make_row_change(1, "d", 9, LAST_SHORT_FILE),
                make_row_change(1, "u", 1, FIRST_LONG_FILE),
            ),
            *(make_row_change(2, "u", 1), make_row_change(2, "c", 2)),
            *(
                make_reassignment_change(3, 1, 6, 7),
                make_reassignment_change(3, 2, 7, 8),
                make_row_change(3, "r", 3),
            ),
            *(
                make_row_change(4, "c", 1, after_row=None),
                make_row_change(4, "d", 2, before_row={}),
            ),
        ),
        "id previous_op problem",
        [
            (1, "d", "missing_insert"),
            (2, "u", "missing_delete"),
            (3, "u", "missing_update"),
        ],
    ),
    "approx_hot_keys": PlanTestCase(
        make_row_changes_input(
            *(
                make_row_change(n, "c", n, after_row=make_user_fields(n))
                for n in range(1, 600)
            ),
            *[
                make_row_change(
                    0, "d", 1, before_row=make_row_image(user_id=-5, product_id=None)
                )
            ]
            * 4,
        ),
        "dimension hot_value",
        [("id", 0), ("user_id", -5)],
    ),
    "topic_health": PlanTestCase(
        {
            "change_messages": [
                *[message(0, make_envelope(1, pos=1, file=FIRST_LONG_FILE))] * 2,
                *(
                    message(offset, make_envelope(2, pos=9, file=LAST_SHORT_FILE))
                    for offset in (3, 4)
                ),
                *(message(5, None), message(6, "")),
            ]
        },
        "n_messages n_tombstones n_missing n_valid n_redelivered n_out_of_order",
        [(5, 1, 2, 3, 1, 1)],
    ),
    "missing_tombstones": PlanTestCase(
        {
            "change_messages": [
                message(0, None, msg_key='{"id": 2}'),
                *(
                    message(n, make_envelope(row_id, "d", n))
                    for n, row_id in enumerate((1, 1, 2, 3), 1)
                ),
                message(5, None, msg_key=json.dumps({"payload": {"id": 1}})),
                message(6, None, msg_key='{"id": 3}', partition_no=1),
            ]
        },
        "id",
        [2, 3],
    ),
    "capture_lag_hourly": PlanTestCase(
        {
            "change_messages": [
                message(
                    offset, make_envelope(row_id, op), appended_at=timestamp_after(lag)
                )
                for offset, (row_id, op, lag) in enumerate(
                    [
                        (1, "c", 60),
                        (1, "c", 90),
                        (2, "c", 60.0019),
                        (3, "c", -1e-4),
                        (4, "r", 99),
                    ]
                )
            ]
        },
        "hour_start n_changes mean_lag_ms max_lag_ms n_slow",
        [(datetime(2024, 3, 10, 2), 3, 40_000.0, 60_001, 1)],
    ),
    "reconcile_replica": PlanTestCase(
        {
            "user_activity_log": [activity(n) for n in (-1, 0, 999, 1000)],
            "activity_replica": [
                make_stored_row(0, 5, user_id=None),
                make_stored_row(7, 5),
                make_stored_row(1001, 5),
            ],
            "row_changes": [
                make_row_change(0, "u", 4),
                make_row_change(1000, "c", 6),
                make_row_change(1001, "d", 6),
            ],
        },
        "range_start n_source n_replica n_missing n_extra n_different in_sync",
        [
            (-1000, 1, 0, 1, 0, 0, False),
            (0, 2, 2, 1, 1, 1, False),
            (1000, 1, 1, 0, 0, 0, True),
        ],
    ),
    "id_gaps": PlanTestCase(
        {
            "user_activity_log": [activity(n) for n in (1, 2, 5, 2**40)],
            "row_changes": [
                make_row_change(n, "d", pos) for pos, n in enumerate((0, 3, 3, 4, 5, 6))
            ],
        },
        "gap_start gap_end n_deleted explained",
        [(3, 4, 2, True), (6, 2**40 - 1, 1, False)],
    ),
    "catalog_mismatch": PlanTestCase(
        {
            **make_activity_log(
                (0, "v", make_product_fields(1, 19.99)),
                *((0, "v", make_product_fields(n)) for n in (2, 3, 4)),
            ),
            "product_catalog": [
                make_product(1, price=19.99),
                make_product(2, "Lamp"),
                make_product(3, price=None),
            ],
        },
        "product_id listed n_other_name n_other_price",
        [(2, True, 1, 0), (3, True, 0, 1), (4, False, 1, 1)],
    ),
    "late_arrivals": PlanTestCase(
        {
            "activity_inbox": [
                *(
                    make_action(1),
                    make_action(2, occurred_at=timestamp_after(-WEEK)),
                    make_action(3, occurred_at=None),
                ),
                make_action(4, timestamp_after(1), occurred_at=timestamp_after(-60)),
                make_action(
                    5,
                    timestamp_after(1),
                    occurred_at=timestamp_after(-60.000001),
                    event_type="purchase",
                ),
            ]
        },
        "allowed_seconds n_actions n_late n_late_purchases",
        [(10, 4, 2, 1), (60, 4, 1, 1), (600, 4, 0, 0), (3600, 4, 0, 0), (DAY, 4, 0, 0)],
    ),
    "daily_activity": PlanTestCase(
        make_activity_log(
            (0, "p", make_product_fields(1, -0.125)),
            (0, "View"),
            (6 * DAY, "v", make_user_fields(8)),
            (WEEK, "a", make_user_fields(9)),
        ),
        "event_date n_events n_users n_users_7d n_views revenue",
        [
            (date(2024, 3, 10), 2, 1, 1, 0, -0.13),
            (date(2024, 3, 16), 1, 1, 2, 1, 0.0),
            (date(2024, 3, 17), 1, 1, 2, 0, 0.0),
        ],
    ),
    "cohort_retention": PlanTestCase(
        make_activity_log(
            (0, "v"),
            (0, "v", make_user_fields(8)),
            (DAY + WEEK, "v"),
            (DAY, "v", make_user_fields(9)),
        ),
        "cohort_week weeks_later n_active retention",
        [
            (date(2024, 3, 4), 0, 2, 1.0),
            (date(2024, 3, 4), 2, 1, 0.5),
            (date(2024, 3, 11), 0, 1, 1.0),
        ],
    ),
    "user_sessions": PlanTestCase(
        make_activity_log(
            (0, "v", make_product_fields(5)), (0, "v"), (1800, "p"), (3601, "purchase ")
        ),
        "session_no ended_at n_events n_products entry_product_id revenue",
        [
            (1, timestamp_after(1800), 3, 2, 5, 2.5),
            (2, timestamp_after(3601), 1, 1, 1, 0.0),
        ],
    ),
    "burst_users": PlanTestCase(
        make_activity_log(
            *[(1760, "v")] * 18,
            *[(1819, "v")] * 2,
            *[(0, "v", make_user_fields(8))] * 19,
            (60, "v", make_user_fields(8)),
        ),
        "user_id peak_load peak_at n_burst_events",
        [(7, 20, timestamp_after(1819), 2)],
    ),
    "user_value": PlanTestCase(
        make_activity_log(
            (0, "p"),
            (0, "p"),
            (DAY, "p", make_user_fields(8)),
            (DAY, "p", make_user_fields(9)),
            (3 * DAY, "v", make_user_fields(1)),
        ),
        "user_id recency_days revenue recency_score frequency_score revenue_score",
        [(7, 3, 5.0, 1, 4, 4), (8, 2, 2.5, 2, 1, 1), (9, 2, 2.5, 2, 1, 1)],
    ),
    "product_funnel": PlanTestCase(
        make_activity_log(
            *((0, event_type) for event_type in "pav"),
            *(
                (seconds, event_type, make_user_fields(8))
                for seconds, event_type in enumerate("avp")
            ),
            *(
                (seconds, event_type, make_user_fields(9))
                for seconds, event_type in enumerate("vpa")
            ),
            (0, "refund", make_product_fields(2)),
        ),
        "product_id n_viewed n_carted n_bought n_other_buyers",
        [(1, 3, 2, 1, 2), (2, 0, 0, 0, 0)],
    ),
    "abandoned_carts": PlanTestCase(
        make_activity_log(
            *((0, "a"), (DAY, "p")),
            *(
                (0, "a", make_product_fields(2)),
                (DAY + 1, "p", make_product_fields(2)),
                (-1, "p", make_product_fields(2)),
            ),
            *((1, "a", make_product_fields(3)), (2, "a", make_product_fields(3))),
        ),
        "id",
        [3, 6],
    ),
    "purchase_attribution": PlanTestCase(
        make_activity_log((0, "p"), (0, "v"), (0, "v"), (WEEK, "p"), (WEEK + 1, "p")),
        "id n_views view_id seconds_to_buy",
        [(1, 2, 3, 0), (4, 2, 3, WEEK), (5, 0, None, None)],
    ),
    "top_products_daily": PlanTestCase(
        make_activity_log(
            *((0, "p", make_product_fields(n)) for n in range(1, 7)),
            (0, "p", {**make_product_fields(6, 0.125), "product_name": "new"}),
        ),
        "place product_id product_name revenue",
        [(1, 6, "new", 2.63), *((n + 1, n, "lamp", 2.5) for n in range(1, 5))],
    ),
    "price_history": PlanTestCase(
        make_activity_log(
            (5, "v"), (0, "v"), (5, "v", make_product_fields(1, 3.0)), (5, "v")
        ),
        "period_no product_price valid_from valid_to n_events",
        [
            (1, 2.5, timestamp_after(0), timestamp_after(5), 2),
            (2, 3.0, timestamp_after(5), timestamp_after(5), 1),
            (3, 2.5, timestamp_after(5), None, 1),
        ],
    ),
    "copurchase_pairs": PlanTestCase(
        make_activity_log(
            *(
                (0, "p"),
                (0, "p"),
                (0, "p", make_product_fields(2)),
                (0, "v", make_product_fields(3)),
            ),
            *((DAY, "p"), (WEEK, "p", make_product_fields(3))),
        ),
        "product_a product_b n_together n_a n_b lift",
        [(1, 2, 1, 2, 1, 1.5)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the cases concurrently, since small Spark jobs spend most of their time waiting."""
    root = tmp_path_factory.mktemp("by-hand")
    plans = all_plans()

    def run_case(name, case):
        for table, rows in case.tables.items():
            write_parquet_file(root / name / f"{table}.parquet", TABLES[table], rows)
        return values(plans[name](spark, str(root / name)), *case.columns.split())

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name, case) for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_plan_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name].expected
