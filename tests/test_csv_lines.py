"""The landed-CSV parser against a line-by-line Python parser written from the same rules."""

import datetime as dt
import decimal
import os
import re

import pytest

from conftest import data_root
from martlake.sources.csv_lines import ORDER_LINE_COLUMNS, parse_transaction_lines

NULLS = {"", "NA", "null", "N/A"}


def _split(text):
    fields, cur, inq, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            inq = not inq
            cur.append(ch)
        elif ch == "," and not inq:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    out = []
    for f in fields:
        t = f.strip(" ")
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1].replace('""', '"')
        out.append(t)
    return out


def _date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _dec(s, scale, precision):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    v = decimal.Decimal(s).quantize(decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP)
    if len(v.as_tuple().digits) > precision and abs(v) >= 10 ** (precision - scale):
        return None
    return v


def brute_force(rows):
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    accepted, rejected = [], []
    for f, lines in by_file.items():
        header = None
        for n, line in sorted(lines):
            text = line[1:] if line.startswith("﻿") else line
            text = text.rstrip("\r")
            if text == "":
                continue
            if header is None:
                header = text
                hfields = _split(header)
                continue
            if text == header:
                continue
            if text.count('"') % 2 == 1:
                rejected.append((f, n))
                continue
            vals = _split(text)
            if len(vals) != len(hfields):
                rejected.append((f, n))
                continue
            rec = {}
            for c in ORDER_LINE_COLUMNS:
                v = vals[hfields.index(c)] if c in hfields else None
                rec[c] = None if v is None or v in NULLS else v
            ok = True
            typed = dict(rec)
            if rec["order_date"] is not None:
                typed["order_date"] = _date(rec["order_date"])
                ok &= typed["order_date"] is not None
            if rec["quantity"] is not None:
                q = rec["quantity"]
                good = re.fullmatch(r"[+-]?[0-9]+", q) and -(2**31) <= int(q) < 2**31
                typed["quantity"] = int(q) if good else None
                ok &= bool(good)
            for c, (p, s) in {"unit_price": (18, 2), "discount": (5, 4), "revenue": (18, 2), "cost": (18, 2),
                              "profit": (18, 2)}.items():
                if rec[c] is not None:
                    typed[c] = _dec(rec[c], s, p)
                    ok &= typed[c] is not None
            if ok:
                accepted.append((f, n, *[typed[c] for c in ORDER_LINE_COLUMNS]))
            else:
                rejected.append((f, n))
    return sorted(accepted, key=repr), sorted(rejected)


def _compare(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = parse_transaction_lines(df)
    got_acc = sorted((tuple(r) for r in parsed.accepted.collect()), key=repr)
    got_rej = sorted((r.file_name, r.line_no) for r in parsed.rejected.collect())
    want_acc, want_rej = brute_force(rows)
    assert got_rej == want_rej
    assert got_acc == want_acc
    counts = {r.file_name: (r.accepted, r.rejected) for r in parsed.file_counts.collect()}
    assert sum(a for a, _ in counts.values()) == len(want_acc)
    assert sum(b for _, b in counts.values()) == len(want_rej)


def test_landed_files_parse_like_the_line_parser(spark):
    path = os.path.join(data_root(), "sf0.01", "transaction_csv_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no landed CSV lines")
    rows = [tuple(r) for r in spark.read.parquet(path).select("file_name", "line_no", "line").collect()]
    _compare(spark, rows)


def test_edge_lines(spark):
    # Made-up landed lines exercising each rule.
    h = "segment,region,order_id,order_date,customer_id,product_id,quantity,unit_price,discount,revenue,cost,profit"
    rows = [
        ("a.csv", 1, "﻿" + h + "\r"),
        ("a.csv", 2, 'Consumer,North,W1,2023-01-05,C1,P1,2,"1,000.00",0.10,1800.00,1000.00,800.00'),
        ("a.csv", 3, "Consumer, North ,W2,2023-01-05,C1,P1,2,10.00,0.10,18.00,10.00,8.00\r\r"),
        ("a.csv", 4, ""),
        ("a.csv", 5, h),
        ("a.csv", 6, '"Home ""Office""",NA,W3,2023-02-30,C1,P1,2,10.00,0,20.00,10.00,10.00'),
        ("a.csv", 7, "Consumer,null,W4,,N/A,P1,+3,10.,.5,-1,10.00,8.00"),
        ("a.csv", 8, "Consumer,North,W5,2023-01-05,C1,P1,2.5,10.00,0,20.00,10.00,10.00"),
        ("a.csv", 9, 'Consumer,"North,W6,2023-01-05,C1,P1,2,10.00,0,20.00,10.00,10.00'),
        ("a.csv", 10, "Consumer,North,W7,2023-01-05,C1"),
        ("a.csv", 11, "Consumer,North,W8,31/12/2022,C1,P1,1,1e3,0,1.00,1.00,0.00"),
        ("b.csv", 1, "order_id,order_date,customer_id,product_id,quantity,unit_price,discount,revenue,cost,profit,region,segment"),
        ("b.csv", 2, "W9,2022-12-31,C2,P2,1,5.00,0.00,5.00,2.00,3.00,East,Corporate"),
        ("b.csv", 3, "W9,2022-12-31,C2,P2,1,5.00,0.00,5.00,2.00,3.00,East,Corporate"),
        ("b.csv", 4, "W10,soon,C2,P2,1,5.00,0.00,5.00,2.00,3.00,East,Corporate"),
    ]
    _compare(spark, rows)


def test_a_line_with_very_many_quotes_parses(spark):
    names = ",".join(ORDER_LINE_COLUMNS)
    # An order line made up for this test, with 100,000 doubled quotes in its customer field.
    values = {c: "1" for c in ORDER_LINE_COLUMNS} | {"order_date": "2022-01-02", "customer_id": '"a,' + '""' * 100_000 + '"'}
    rows = [("f", 1, names), ("f", 2, ",".join(values[c] for c in ORDER_LINE_COLUMNS))]
    parsed = parse_transaction_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert parsed.accepted.first().customer_id == "a," + '"' * 100_000
