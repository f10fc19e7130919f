"""Boundary cases of every rule, on small tables built here.

All rows are invented for the tests.  Times are epoch seconds; T is a
multiple of one hour, so window edges fall on round numbers.
"""

from datetime import datetime, timezone

from eventide.operators import ingest

T = 1748822400  # 2025-06-02 00:00:00 UTC


def utc(s):
    return datetime.fromtimestamp(s, tz=timezone.utc).replace(tzinfo=None)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


# ---- windows and rankings --------------------------------------------------------------


# ---- ingest ----------------------------------------------------------------------------

def test_csv_lines(spark, make_folder):
    lines = [("ad_click", "a.csv", 1, "1,2,Zhejiang,Hangzhou,100"),
             ("ad_click", "a.csv", 1, "1,2,Zhejiang,Hangzhou,100"),   # landed twice
             ("ad_click", "a.csv", 2, "1,2,Zhejiang,Hangzhou"),        # short
             ("ad_click", "a.csv", 3, "1,2x,Zhejiang,Hangzhou,100"),   # bad number
             ("ad_click", "a.csv", 4, " 1,2,Zhejiang,Hangzhou,100"),   # padded number
             ("ad_click", "a.csv", 5, "+1,-2, \"Zj\" ,,100,extra"),    # sign, kept text, empty city, extra field
             ("ad_click", "a.csv", 6, "1,2,Zhejiang,Hangzhou,100\r"),  # trailing CR
             ("ad_click", "a.csv", 7, "1,2,Zhejiang,Hangzhou,99999999999999999999"),
             ("ad_click", "a.csv", 8, "1,2,Zhejiang,Hangzhou,100,,,"),  # trailing empties dropped
             ("login", "b.csv", 1, "1,10.0.0.1,fail,100")]
    f = make_folder(raw_lines=lines)
    got = ingest.ingest_ad_clicks(spark.read.parquet(f + "/raw_lines.parquet"))
    valid = {r.line_no: r for r in got.valid.collect()}
    assert sorted(valid) == [1, 5, 8]
    assert valid[5].province == ' "Zj" ' and valid[5].city == "" and valid[5].ad_id == -2
    assert valid[1].ts == utc(100)
    reasons = {r.line_no: r.reason for r in got.invalid.collect()}
    assert reasons == {2: "fewer than 5 fields", 3: "bad ad_id", 4: "bad user_id", 6: "bad ts", 7: "bad ts"}


def test_strict_mode_fails_on_bad_line(spark, make_folder):
    import pytest
    f = make_folder(raw_lines=[("order", "o.csv", 1, "1,create,,100"), ("order", "o.csv", 2, "x,pay,t,100")])
    raw = spark.read.parquet(f + "/raw_lines.parquet")
    assert rows(ingest.ingest_orders(raw).valid, "order_id", "tx_id") == [(1, "")]
    with pytest.raises(Exception, match="invalid order line"):
        ingest.ingest_orders(raw, strict=True).valid.collect()


def test_access_log_lines(spark, make_folder):
    f = make_folder(access_log=[
        (0, "1.2.3.4 - - 02/06/2025:10:00:00 +0800 GET /a"),
        (1, "1.2.3.4 77 - 02/06/2025:10:00:00 -0530 POST /b 200 12"),
        (2, "1.2.3.4 - - 13/13/2025:10:00:00 +0000 GET /c"),
        (3, "1.2.3.4  - 02/06/2025:10:00:00 +0000 GET /d"),
        (4, ""),
        (5, '1.2.3.4 - - [02/06/2025:10:00:00 +0000] "GET /e HTTP/1.1"'),
        (6, "1.2.3.4 - - 02/06/2025:10:00:00 +0000 GET"),
        (7, "1.2.3.4 - - 02/06/2025:10:00:00 +0000 GET /a.css?v=1 "),
    ])
    res = ingest.ingest_access_log(spark.read.parquet(f + "/access_log.parquet"))
    valid = {r.seq: r for r in res.valid.collect()}
    assert sorted(valid) == [0, 1, 3, 7]
    assert valid[3].user_id == ""  # a doubled space makes an empty piece; the line still has 7 pieces
    assert valid[0].ts == datetime(2025, 6, 2, 2, 0) and valid[0].user_id == "-"
    assert valid[1].ts == datetime(2025, 6, 2, 15, 30) and valid[1].method == "POST"
    assert valid[7].url == "/a.css?v=1"
    assert res.invalid.count() == 4


# ---- lateness --------------------------------------------------------------------------


# ---- click fraud -----------------------------------------------------------------------

def _clicks(n, user, ad, start, step=1, seq0=0):
    return [(seq0 + i, user, ad, "P", "C", start + i * step) for i in range(n)]


# ---- logins ----------------------------------------------------------------------------

def _logins(spec, user=1):
    return [(i, user, "10.0.0.1", state, ts) for i, (state, ts) in enumerate(spec)]


# ---- orders and payments ---------------------------------------------------------------


def test_published_messages_read_back_as_the_same_rows(spark, make_folder, tmp_path):
    """Behaviour rows -> comma-separated messages -> text files -> ingest gives the rows back."""
    from eventide.sources.kafka import behavior_messages
    from eventide.sources.lines import read_lines
    src = [(1, 10, 100, 5, "pv", T), (2, 11, 101, 6, "cart", T + 1), (3, -12, 102, 7, " Pv ", T + 2),
           (4, 13, None, 8, "buy", T + 3), (5, 14, 104, None, "fav", T + 4), (6, 15, 105, 9, None, T + 5)]
    f = make_folder(user_behavior=src)
    messages = behavior_messages(spark.read.parquet(f + "/user_behavior.parquet"))
    assert sorted(r.value for r in messages.collect())[:2] == ["-12,102,7, Pv ,1748822402", "10,100,5,pv,1748822400"]
    messages.write.text(str(tmp_path / "feed"))
    lines = read_lines(spark, str(tmp_path / "feed"))
    back = ingest.ingest_behavior(lines, ["file", "line_no"])
    got = sorted((r.user_id, r.item_id, r.category_id, r.behavior, int(r.ts.replace(tzinfo=timezone.utc).timestamp()))
                 for r in back.valid.collect())
    # a null number is published as an empty field, which is not a number, so that row is refused;
    # a null behaviour comes back as the empty text it was published as
    assert got == sorted((u, i, c, b or "", t) for _, u, i, c, b, t in src if None not in (i, c))
    assert back.invalid.count() == 2
