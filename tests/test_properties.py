"""Property checks against plain-Python versions of the rules, on random dirty inputs.

All inputs are generated for the test.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paytrail.functions.cleaning import money
from paytrail.plans import ledger
from paytrail.sources.reports import (
    load_forward_report,
    load_reverse_report,
    load_rt_report,
    load_rto_report,
    load_sales_sheet,
)
from tests.helpers import FWD_LEDGER_COLS, REV_LEDGER_COLS, RT_COLS, RTO_COLS, SALES_COLS, raw

EDGE = " \t\r\n\f\v"
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_money(text: str | None) -> Decimal:
    """The money rule in plain Python: the number the trimmed text spells, else 0."""
    if text is None:
        return Decimal("0.0000")
    t = text.strip(EDGE)
    if not NUMBER.match(t):
        return Decimal("0.0000")
    try:
        d = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.0000")
    return d if abs(d) < Decimal(10) ** 14 else Decimal("0.0000")


def py_id(text: str | None) -> str | None:
    if text is None:
        return None
    t = text.strip(EDGE)
    return t or None


pad = st.sampled_from(["", " ", "\t", "  ", " \t"])
digits = st.text(alphabet="0123456789", min_size=1, max_size=6)
numberish = st.builds(
    lambda s, a, b, e, p, q: f"{p}{s}{a}{b}{e}{q}",
    st.sampled_from(["", "-", "+"]),
    digits,
    st.sampled_from(["", ".", ".5", ".25", ".125", ".00005"]),
    st.sampled_from(["", "e3", "E-2", "e+1", "e40"]),
    pad,
    pad,
)
junk = st.sampled_from(["", "NA", "NaN", "-", "abc", "n/a", "1,200.00", "Infinity", "1e", ".", "+-1", "12a"])
money_text = st.one_of(st.none(), numberish, junk)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(money_text, min_size=1, max_size=30))
def test_money_rule_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(money(F.col("s"))).collect()]
    assert got == [py_money(v) for v in values]


order_id = st.sampled_from(["1", " 1", "1\t", "2", "02", "3", "", None, " "])
small_money = st.one_of(st.sampled_from(["0", "-5", "10", "12.5", "abc", "", None, "100", "-150", "1e2"]), numberish)


def _q(d: Decimal) -> Decimal:
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def py_ledger(sales, fwd, rev, rto, rt):
    """The order ledger computed line by line in Python from the raw rows (line_no = position + 1)."""
    first = {}
    for row in sales:
        oid = py_id(row[0])
        if oid is not None and oid not in first:
            first[oid] = row
    f_sum, r_sum = {}, {}
    # Forward rows hold ctt, logistics, add_pre, add_post, actual, pending at 2..7;
    # reverse rows hold ctt, logistics, add_pre, add_post, pending at 1..5.
    for rows, target, cells in ((fwd, f_sum, slice(2, 8)), (rev, r_sum, slice(1, 6))):
        for row in rows:
            oid = py_id(row[0])
            if oid is None:
                continue
            acc = target.setdefault(oid, [Decimal(0)] * 6)
            for j, v in enumerate(row[cells]):
                acc[j] += py_money(v)
    last_rto, last_rt = {}, {}
    for rows, target in ((rto, last_rto), (rt, last_rt)):
        for row in rows:
            oid = py_id(row[2])
            if oid is not None:
                target[oid] = py_money(row[3])
    out = {}
    for oid, s in first.items():
        price = _q(py_money(s[3]))
        f = [_q(x) for x in f_sum.get(oid, [Decimal(0)] * 6)]
        r = [_q(x) for x in r_sum.get(oid, [Decimal(0)] * 6)]
        calc = price - abs(f[0]) - abs(f[1]) - abs(f[2]) - abs(f[3])
        received, pending = f[4], f[5]
        diff = calc - received
        deducted = abs(r[0]) - abs(r[1]) + abs(r[2]) + abs(r[3])
        r_pending = r[4]
        if received == 0 and pending == 0:
            status = "Not Received"
        elif pending > 0 or r_pending > 0:
            status = "Pending"
        elif abs(diff) <= 2:
            status = "Received"
        elif diff > 2:
            status = "Pending"
        else:
            status = "Received"
        otype = "Sale" + (" + RTO" if oid in last_rto else "") + (" + RT" if oid in last_rt else "")
        out[oid] = (otype, _q(calc), received, _q(diff), pending, _q(deducted), r_pending, _q(received - deducted), status,
                    _q(last_rto.get(oid, Decimal(0))), _q(last_rt.get(oid, Decimal(0))))
    return out


sales_row = st.tuples(order_id, st.just("x"), st.just("p"), small_money, small_money, st.sampled_from(["C", None]), st.just("on"))
fwd_row = st.tuples(order_id, st.just("p"), small_money, small_money, small_money, small_money, small_money, small_money, small_money)
rev_row = st.tuples(order_id, small_money, small_money, small_money, small_money, small_money, small_money)
ret_row = st.tuples(st.just("c"), st.just("a"), order_id, small_money)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    sales=st.lists(sales_row, min_size=1, max_size=8),
    fwd=st.lists(fwd_row, max_size=8),
    rev=st.lists(rev_row, max_size=5),
    rto=st.lists(ret_row, max_size=4),
    rt=st.lists(ret_row, max_size=4),
)
def test_ledger_matches_plain_python(spark, sales, fwd, rev, rto, rt):
    book = ledger.order_settlement(
        load_sales_sheet(raw(spark, SALES_COLS, sales)),
        load_forward_report(raw(spark, FWD_LEDGER_COLS, fwd)),
        load_reverse_report(raw(spark, REV_LEDGER_COLS, rev)),
        load_rto_report(raw(spark, RTO_COLS, rto)),
        load_rt_report(raw(spark, RT_COLS, rt)),
    )
    got = {
        r["order_id"]: (
            r["order_type"], r["fwd_calculated"], r["fwd_received"], r["fwd_difference"], r["fwd_pending"],
            r["rev_deducted"], r["rev_pending"], r["net_amount"], r["payment_status"], r["rto_value"], r["rt_value"],
        )
        for r in book.collect()
    }
    assert got == py_ledger(sales, fwd, rev, rto, rt)


packet = st.sampled_from(["a", " a", "b", "b\t", "c", "0c", "", None])
fwd_packet_row = st.tuples(st.just("o"), packet, small_money, small_money, st.just("INV"))
sales_packet_row = st.tuples(st.just("o"), st.just("o"), packet, small_money, small_money)


def py_packets(fwd, sales):
    """Packet matching in plain Python: (fwd line, sales line, status) for every output row."""
    out = []
    f_lines = [(i + 1, py_id(r[1]), py_money(r[2]), py_money(r[3])) for i, r in enumerate(fwd)]
    s_lines = [(i + 1, py_id(r[2]), py_money(r[4])) for i, r in enumerate(sales)]
    s_keys = {k for _, k, _ in s_lines if k is not None}
    f_keys = {k for _, k, _, _ in f_lines if k is not None}
    for fl, fk, amount, pending in f_lines:
        partners = [(sl, inv) for sl, sk, inv in s_lines if fk is not None and sk == fk]
        for sl, inv in partners:
            out.append((fl, sl, "Matched" if abs(amount - inv) < 2 else "Amount Mismatch"))
        if fk is None or fk not in s_keys:
            out.append((fl, None, "PG Only - Settlement Pending" if pending > 0 else "PG Only - Settled"))
    for sl, sk, _ in s_lines:
        if sk is None or sk not in f_keys:
            out.append((None, sl, "Sales Only - Not in PG"))
    return sorted(out, key=str)
