"""Small event tables built by the tests."""

from __future__ import annotations

import datetime as dt

from ridelens.schema import EVENT_SCHEMA


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def event(user, device, created, name, received=None, zone="Hamburg", version="3.1.13", os_name="iOS"):
    created_ts = ts(created)
    return {
        "anonymous_id": user,
        "business_zoned": zone,
        "context_app_version": version,
        "context_device_id": device,
        "context_os_name": os_name,
        "event_name": name,
        "received_at": ts(received) if received else created_ts + dt.timedelta(seconds=1),
        "created_at": created_ts,
    }


# Golden rows: (id, user, device, time, event, gap, rides, session, booked, preceding, seconds)
D = "2020-06-01 "
GOLDEN = [
    (1, "U1", "D1", "10:00:00", "Map Viewed", 0, 0, 0, "Y", None, None),
    (2, "u1", "d1", "10:02:00", "Ride Started - Successful", 2, 0, 0, "Y", "Map Viewed", 120),
    (3, "U1", "D1", "10:16:59.499999", "Map Viewed", 14, 0, 0, "Y", None, None),
    (4, "U1", "D1", "10:31:58.999999", "Ride Done - Successful", 15, 1, 1, "Y", "Ride Started - Successful", 1798.999999),
    (5, "U1", "D1", "11:00:00", "Application Opened", 28, 1, 2, "N", None, None),
    (6, "U1", "D1", "11:15:00", "Application Opened", 15, 1, 3, "Y", None, None),
    (7, "U1", "D1", "11:16:00", "Ride Started - Successful", 1, 1, 3, "Y", "Application Opened", 60),
    (8, "U1", "D1", "11:20:00", "Ride Started - Successful", 4, 1, 3, "Y", "Ride Started - Successful", 240),
    (9, "U1", "D1", "11:30:00", "Ride Done - Successful", 10, 2, 3, "Y", "Ride Started - Successful", 600),
    (10, "U1", "D1", "11:31:00", "Ride Done - Successful", 1, 3, 3, "Y", "Ride Done - Successful", 60),
    (11, "U1", "D2", "10:01:00", "Ride Started - Successful", 0, 0, 0, "Y", None, None),
    (12, "U2", "D3", "09:00:00", "Ride Started - Failed", 0, 0, 0, "Y", None, None),
    (13, "U2", "D3", "09:30:00", "ride done", 30, 0, 1, "N", None, None),
    (14, "U2", "D3", "09:31:00", None, 1, 0, 1, "N", None, None),
    (15, "U2", "D3", "10:00:00", "Ride Done - Failed", 29, 1, 2, "Y", None, None),
    (16, None, None, "08:00:00", "Rating Screen", 0, 0, 0, "Y", None, None),
    (17, None, None, "08:05:00", "Map Viewed", 5, 0, 0, "Y", None, None),
]


def golden_rows():
    return [event(g[1], g[2], D + g[3], g[4]) for g in GOLDEN]


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in EVENT_SCHEMA.fieldNames()) for r in rows], EVENT_SCHEMA)
