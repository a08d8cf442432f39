import hashlib
import os
from datetime import datetime, timedelta, timezone

import pytest

from tablecraft.plans import exchange
from tablecraft.plans.exchange import order_price_report, post_archive_manifest
from tablecraft.sources.tables import SCHEMAS
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_messages_read_back_unchanged(spark, which):
    base = os.path.join(data_root(), which)
    assert_same_rows(exchange.messages_delimited_roundtrip(spark, base), base, exchange.MESSAGES_DELIMITED_ROUNDTRIP_SQL)


def test_awkward_messages_survive_as_text(spark, tmp_path):
    # Made-up messages with every character that the format treats specially.
    bodies = [None, "", " ", "\\", "\\N", "\\E", "\\st", "\t\n\r\0", '"open', 'a"b"', "a\\\tb", "  é 🎈  ", "\r\n", "\\\\n"]
    rows = [(i, body, bodies[-i - 1]) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "message_id bigint, raw_label string, body string").write.parquet(str(tmp_path / "messages.parquet"))
    got = exchange.messages_delimited_roundtrip(spark, str(tmp_path), str(tmp_path / "text")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == rows


AWKWARD = ["plain", None, "", "\\", "\\t", "a\\tb", "\\N", "\\E", "tab\tnew\nline\rend", " blanks ", '"quoted", x', "\0\1#é", "o_orderkey", "ends with \\"]


def test_priced_orders_survive_awkward_text(spark, tmp_path):
    rows = [(i, None if i == 3 else 7, text, 500.0 + i) for i, text in enumerate(AWKWARD)]
    rows += [(100, 1, "x", p) for p in (99.5, None, float("nan"), 499.99)] + [(101, 1, "x", 1000.1), (102, 1, "x", 1000.1)]
    table = spark.createDataFrame(rows, "o_orderkey long, o_custkey long, o_orderpriority string, o_totalprice double")
    table.repartition(3).write.parquet(str(tmp_path / "orders.parquet"))
    got = [tuple(r) for r in order_price_report(spark, str(tmp_path)).collect()]
    assert got == sorted([r for r in rows if r[3] and r[3] >= 500], key=lambda r: (-r[3], r[0]))


def test_hourly_files_match_files_built_by_hand(spark, tmp_path):
    at = datetime(2026, 3, 1, 10, tzinfo=timezone.utc)
    posts = [(90 - i, at + timedelta(minutes=20 * i), at, 5, "en", text) for i, text in enumerate(AWKWARD)]
    table = spark.createDataFrame(posts + posts[:3], SCHEMAS["posts"])
    table.repartition(4).write.parquet(str(tmp_path / "posts.parquet"))
    files = {}
    for post_id, created, *_, text in sorted(posts):
        for plain, mark in {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}.items():
            text = text and text.replace(plain, mark)
        hour = created.replace(minute=0, tzinfo=None)
        files[hour] = files.get(hour, "") + f"{post_id}\t{'\\N' if text is None else text}\n"
    want = {h: (t.count("\n"), len(t.encode()), hashlib.sha256(t.encode()).hexdigest()) for h, t in files.items()}
    assert {r[0]: tuple(r[1:]) for r in post_archive_manifest(spark, str(tmp_path)).collect()} == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_priced_orders_match_sql(spark, which):
    base = os.path.join(data_root(), which)
    assert_same_rows(order_price_report(spark, base), base, exchange.ORDER_PRICE_REPORT_SQL, ordered=True)


def test_hourly_files_match_sql(spark):
    base = os.path.join(data_root(), "odd")
    assert_same_rows(post_archive_manifest(spark, base), base, exchange.POST_ARCHIVE_MANIFEST_SQL)
