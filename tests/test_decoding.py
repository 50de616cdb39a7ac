"""Which change records decode, which are quarantined, and that each change has one verdict."""

from __future__ import annotations

import datetime as dt

import pytest

from changeviews.operators import changes
from changeviews.sources.feed import allow_list
from changeviews.tables import FEED_SCHEMA

GOOD = '{"customer_id": 7, "frequency": 3}'


def checked(spark, images, folder):
    """Preference creates with the given ``(seq, after)``, delivered a minute apart, judged and written."""
    source = {f.name: None for f in FEED_SCHEMA["source"].dataType.fields} | {
        "db": "shop", "table": "customer_preference_tab", "ts_ms": 1}
    start = dt.datetime(2025, 3, 1)
    rows = [{"seq": seq, "op": "c", "source": source, "before": None, "after": after,
             "arrived_at": start + dt.timedelta(minutes=i)} for i, (seq, after) in enumerate(images)]
    changes.check_all(allow_list(spark.createDataFrame(rows, FEED_SCHEMA))).write.parquet(str(folder))
    return spark.read.parquet(str(folder))


# Made-up images, some damaged on purpose.
@pytest.mark.parametrize("image, reason", [
    (GOOD, None),
    (f"\n\t {GOOD}\r\n", None),
    ('{"customer_id": 7, "frequency": 3, "more": [{"a": 1} ]}', None),
    ('{"customer_id": 7, "frequency": 3, "more": "}]"}', None),
    (f"{GOOD} garbage", "malformed"),
    (f"{GOOD} {GOOD}", "malformed"),
    (f"{GOOD},{GOOD}", "malformed"),
    (f"{GOOD}]", "malformed"),
    (f"{GOOD}] garbage", "malformed"),
    (f"{GOOD}}}", "malformed"),
    (f"[{GOOD}]", "malformed"),
    (GOOD[:-4], "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ('{"customer_id": 7}', "missing"),
    ('{"customer_id": 7, "frequency": null}', "null"),
    ('{"customer_id": "7", "frequency": 3}', "type"),
])
def test_an_image_is_one_json_object(spark, tmp_path, image, reason):
    table = checked(spark, [(1, image)], tmp_path / "checked")
    assert [r.reason for r in changes.quarantine(table).collect()] == ([] if reason is None else [reason])
    assert [(r.key, r.a_frequency) for r in changes.valid(table).collect()] == ([(7, 3)] if reason is None else [])


def test_a_change_with_one_good_delivery_is_not_quarantined(spark, tmp_path):
    table = checked(spark, [(1, None), (2, "{"), (1, GOOD), (2, None), (3, GOOD)], tmp_path / "checked")
    assert {r.seq for r in changes.valid(table).collect()} == {1, 3}
    assert [(r.seq, r.record) for r in changes.quarantine(table).collect()] == [(2, "{")]
