"""A plain-Python serial model of the reservation rules, used as a
brute-force check of the distributed fold on small tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq

DIGITS = re.compile(r"[0-9]+")
WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　"


def _rows(location, name):
    return pq.read_table(os.path.join(location, f"{name}.parquet")).to_pylist()


def _strip(v):
    return None if v is None else v.strip(WS)


def parse(location):
    seen, out = set(), []
    for c in _rows(location, "commands"):
        if c["command_id"] in seen:
            continue
        seen.add(c["command_id"])
        tokens = (c["seat_list"] or "").split(",")
        c["seat_ids"] = [int(x) for x in tokens if DIGITS.fullmatch(x)]
        name, email, phone = (_strip(c[k]) for k in ("customer_name", "customer_email", "customer_phone"))
        c["valid"], c["reason"] = True, None
        if c["kind"] == "BOOK" and c["booking_source"] == "ONLINE":
            if not name or not email or not phone:
                c["valid"], c["reason"] = False, "MISSING_CONTACT"
        out.append(c)
    return out


def resolve(location):
    seats = {s["id"]: s for s in _rows(location, "seats")}
    prices = {t["id"]: t["base_price_lkr"] for t in _rows(location, "seat_types")}
    shows = {s["id"]: s for s in _rows(location, "showtimes")}
    bookings = {b["id"]: b for b in _rows(location, "bookings")}
    sold: dict[tuple, int] = {}
    sales: dict[int, tuple[int, list[int]]] = {}
    for t in _rows(location, "booking_seats"):
        b = bookings.get(t["booking_id"])
        if b is None or b["booking_status"] in (None, "CANCELLED"):
            continue
        key = (b["showtime_id"], t["seat_id"])
        sold[key] = sold.get(key, 0) + 1
        sales.setdefault(b["id"], (b["showtime_id"], []))[1].append(t["seat_id"])
    holds = {(h["showtime_id"], h["seat_id"]): (h["session_id"], h["expires_at"])
             for h in _rows(location, "seat_holds")}
    cmds = sorted(parse(location), key=lambda c: (c["ts"], c["command_id"]))
    book_show = {c["command_id"]: c["showtime_id"] for c in cmds if c["kind"] == "BOOK"}
    out = {}
    for c in cmds:
        cid, ts, show = c["command_id"], c["ts"], c["showtime_id"]
        if not c["valid"]:
            out[cid] = (False, c["reason"], None, None, None, None)
            continue
        ids = c["seat_ids"]
        distinct = sorted(set(ids))
        if c["kind"] == "CANCEL":
            sale = sales.pop(c["booking_id"], None)
            if sale:
                for s in sale[1]:
                    sold[(sale[0], s)] -= 1
            out[cid] = (True, None, None, None, None, None)
            continue
        if not ids:
            out[cid] = (False, "NO_SEATS", None, None, None, None)
            continue
        if c["kind"] == "HOLD":
            st = shows.get(show)
            if st is None or st["is_active"] is not True:
                out[cid] = (False, "BAD_SHOWTIME", None, None, None, None)
                continue
            in_hall = [s for s in distinct if s in seats and seats[s]["hall_id"] == st["hall_id"]]
            if len(in_hall) < len(ids):
                out[cid] = (False, "SEAT_NOT_IN_HALL", None, None, None, None)
                continue
            booked = [s for s in distinct if sold.get((show, s), 0) > 0]
            if booked:
                out[cid] = (False, "ALREADY_BOOKED", seats[booked[0]]["seat_number"], None, None, None)
                continue
            rival = [s for s in distinct if (show, s) in holds and holds[(show, s)][1] > ts
                     and holds[(show, s)][0] != c["session_id"]]
            if rival:
                out[cid] = (False, "HELD_BY_OTHER", seats[rival[0]]["seat_number"], None, None, None)
                continue
            exp = (ts + dt.timedelta(minutes=5)).replace(microsecond=0)
            for s in distinct:
                holds[(show, s)] = (c["session_id"], exp)
            out[cid] = (True, None, None, exp, None, None)
            continue
        known = [s for s in distinct if s in seats and seats[s]["seat_type_id"] in prices]
        if len(known) < len(ids):
            out[cid] = (False, "INVALID_SEATS", None, None, None, None)
            continue
        booked = [s for s in distinct if sold.get((show, s), 0) > 0]
        if booked:
            out[cid] = (False, "ALREADY_BOOKED", seats[booked[0]]["seat_number"], None, None, None)
            continue
        if show not in shows:
            out[cid] = (False, "BAD_SHOWTIME", None, None, None, None)
            continue
        total = sum((prices[seats[s]["seat_type_id"]] for s in distinct), Decimal("0.00"))
        if c["booking_source"] == "ONLINE":
            total += Decimal("50.00")
        for s in distinct:
            sold[(show, s)] = sold.get((show, s), 0) + 1
        sales[cid] = (show, distinct)
        for key in [k for k, h in holds.items()
                    if k[0] == show and (k[1] in distinct or h[0] == c["session_id"])]:
            del holds[key]
        out[cid] = (True, None, None, None, cid, total)
    assert book_show is not None
    return out
