"""Plain-Python statement of the session rules, used as a brute-force check."""

from __future__ import annotations

from decimal import Decimal

BOOK = ("Ride Started", "Ride Done", "Rating Screen")
START_ANCHORS = ("Application Opened", "Ride Started - Successful")
DONE_ANCHORS = ("Ride Started - Successful", "Ride Done - Successful")
COLS = ["anonymous_id", "business_zoned", "context_app_version", "context_device_id",
        "context_os_name", "event_name", "received_at", "created_at"]


def _low(v):
    return None if v is None else v.lower()


def _key(v):
    return (v is not None, v)


def order_key(r, extra=()):
    return (r["created_at"], r["received_at"]) + tuple(_key(r[c]) for c in COLS[:6]) + tuple(r[c] for c in extra)


def minute_gap(later, earlier):
    us = (later - earlier) // __import__("datetime").timedelta(microseconds=1)
    return int((Decimal(us) / Decimal(1_000_000) + Decimal("0.5")) // 60)


def sessions(rows, gap=15, extra=()):
    """Rows (dicts) -> list of dicts with the booking_sessions and timeline columns."""
    ents = {}
    for r in rows:
        ents.setdefault((_low(r["anonymous_id"]), _low(r["context_device_id"])), []).append(r)
    out = []
    for key, rs in ents.items():
        rs = sorted(rs, key=lambda r: order_key(r, extra))
        sess = 0
        rides = 0
        labelled = []
        for i, r in enumerate(rs):
            g = 0 if i == 0 else minute_gap(r["created_at"], rs[i - 1]["created_at"])
            if i > 0 and g >= gap:
                sess += 1
            name = r["event_name"]
            if name is not None and "Ride Done" in name:
                rides += 1
            anchor = None
            if i > 0 and name in ("Ride Started - Successful", "Ride Done - Successful"):
                kinds = START_ANCHORS if name == "Ride Started - Successful" else DONE_ANCHORS
                anchor = rs[0]
                for p in reversed(rs[:i]):
                    if p["event_name"] in kinds:
                        anchor = p
                        break
            d = dict(r)
            d.update(anonymous_key=key[0], device_key=key[1], minute_diff_between_events=g,
                     running_ride_count=rides, sess_count=sess,
                     preceeding_event=None if anchor is None else anchor["event_name"],
                     event_interval=None if anchor is None else r["created_at"] - anchor["created_at"])
            labelled.append(d)
        booked = {}
        for d in labelled:
            n = d["event_name"]
            hit = n is not None and any(b in n for b in BOOK)
            booked[d["sess_count"]] = booked.get(d["sess_count"], False) or hit
        pos = 0
        for i, d in enumerate(labelled):
            d["succesful_booking"] = "Y" if booked[d["sess_count"]] else "N"
            same = i > 0 and labelled[i - 1]["sess_count"] == d["sess_count"]
            pos = pos + 1 if same else 0
            d["pos_in_session"] = pos
            d["has_previous"] = same
            d["prev_event_name"] = labelled[i - 1]["event_name"] if same else None
        out.extend(labelled)
    return out
