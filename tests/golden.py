"""A hand-checked plant scenario covering the tricky semantics.

All times are on 2026-03-22 from 10:00 plant time; ``mm:ss[.ffffff]`` below
is prefixed with ``2026-03-22T10:``.  The expected product rows were derived
by hand from the rules the jobs implement:

* SN01 clean product; inclusive bounds, millisecond truncation of the time
  text, a 4.2 s stage lasts 4 whole seconds; other machines and stages ignored
* SN02 no readings: counts 0, disturbed by a stage 1 reason
* SN03 an IDLE reading disturbs; stage 2 is open, so its count is NULL
* SN04 repeated markers merge, a reading resent under a new offset counts
  twice, NULL status and measure; stage 2 on another machine does not join
* SN05 stage 1 has no start: detail rows for stage 2, no product row
* SN06 end before start: negative duration, no readings
* SN07/SN08 a reading on a shared bound counts for both; a reason on a pause
* NULL serial forms its own group but its stages do not join
* SN09 an unknown process: an interval and nothing else
* SN10/SN11 disturbed only by a stage 2 status / only by a stage 2 reason
"""

from __future__ import annotations

DAY = "2026-03-22T10:"

# serial_no, process, event_type, time, equipment_id, reason
MARKERS = [
    ("SN01", "process_1", "start", "00:00.900400", "m1", None),
    ("SN01", "process_1", "end", "00:05.100200", "m1", None),
    ("SN01", "process_2", "start", "00:07", "m1", None),
    ("SN01", "process_2", "end", "00:13", "m1", None),
    ("SN02", "process_1", "start", "01:00", "m1", None),
    ("SN02", "process_1", "end", "01:06", "m1", "STOP_INCLUDED"),
    ("SN02", "process_2", "start", "01:08", "m1", None),
    ("SN02", "process_2", "end", "01:13", "m1", None),
    ("SN03", "process_1", "start", "02:00", "m1", None),
    ("SN03", "process_1", "end", "02:05", "m1", None),
    ("SN03", "process_2", "start", "02:07", "m1", None),
    ("SN04", "process_1", "start", "03:00", "m1", None),
    ("SN04", "process_1", "start", "03:01", "m1", None),
    ("SN04", "process_1", "end", "03:04", "m1", None),
    ("SN04", "process_1", "end", "03:06", "m1", None),
    ("SN04", "process_2", "start", "03:08", "m2", None),
    ("SN04", "process_2", "end", "03:14", "m2", "STOP_INCLUDED"),
    ("SN05", "process_1", "end", "03:58", "m1", None),
    ("SN05", "process_2", "start", "04:00", "m1", None),
    ("SN05", "process_2", "end", "04:05", "m1", None),
    ("SN06", "process_1", "start", "05:05.500000", "m1", None),
    ("SN06", "process_1", "end", "05:01", "m1", None),
    ("SN07", "process_1", "start", "06:00", "m1", None),
    ("SN07", "process_1", "pause", "06:02", "m1", "JAM"),
    ("SN07", "process_1", "end", "06:05", "m1", None),
    ("SN08", "process_1", "start", "06:05", "m1", None),
    ("SN08", "process_1", "end", "06:10", "m1", None),
    (None, "process_1", "start", "07:00", "m1", None),
    (None, "process_1", "end", "07:04", "m1", None),
    (None, "process_2", "start", "07:06", "m1", None),
    (None, "process_2", "end", "07:11", "m1", None),
    ("SN09", "process_3", "start", "08:00", "m1", None),
    ("SN09", "process_3", "end", "08:05", "m1", None),
    ("SN10", "process_1", "start", "09:00", "m1", None),
    ("SN10", "process_1", "end", "09:04", "m1", None),
    ("SN10", "process_2", "start", "09:06", "m1", None),
    ("SN10", "process_2", "end", "09:11", "m1", None),
    ("SN11", "process_1", "start", "10:00", "m1", None),
    ("SN11", "process_1", "end", "10:04", "m1", None),
    ("SN11", "process_2", "start", "10:06", "m1", None),
    ("SN11", "process_2", "end", "10:15", "m1", "STOP_INCLUDED"),
]

# time, value_temp, value_vibration, unit, status
SENSOR_A = [
    ("00:00.899999", 25.0, 0.125, "m1", "IDLE"),
    ("00:00.900100", 30.0, 0.25, "m1", "RUNNING"),
    ("00:03", 31.0, 0.5, "m1", "RUNNING"),
    ("00:03", 99.0, 9.0, "m9", "IDLE"),
    ("00:05.100900", 32.0, 0.75, "m1", "RUNNING"),
    ("00:05.101000", 25.0, 0.125, "m1", "IDLE"),
    ("00:08", 25.0, 0.125, "m1", "IDLE"),
    ("02:01", 25.0, 0.125, "m1", "IDLE"),
    ("03:02", 30.0, 0.25, "m1", None),
    ("03:02", 30.0, 0.25, "m1", None),
    ("03:05", None, 1.0, "m1", "RUNNING"),
    ("05:03", 30.0, 0.25, "m1", "RUNNING"),
    ("06:05", 29.0, 0.5, "m1", "RUNNING"),
    ("08:02", 30.0, 0.25, "m1", "RUNNING"),
]

# time, pressure, current, line, status
SENSOR_B = [
    ("00:02", 94.0, 6.5, "m1", "IDLE"),
    ("00:07", 100.0, 8.0, "m1", "RUNNING"),
    ("00:13", 104.0, 9.0, "m1", "RUNNING"),
    ("02:08", 102.0, 8.0, "m1", "RUNNING"),
    ("03:09", 110.0, 10.0, "m2", "RUNNING_WITH_DISTURBANCE"),
    ("04:01", 102.0, 8.0, "m1", "RUNNING"),
    ("09:07", 110.0, 10.0, "m1", "RUNNING_WITH_DISTURBANCE"),
]

# serial_no, process_1_duration_sec, avg_temp_a, max_temp_a, avg_vibration_a, cnt_sensor_a,
# process_2_duration_sec, avg_pressure_b, max_pressure_b, avg_current_b, cnt_sensor_b,
# has_disturbance; equipment_id is m1 throughout
EXPECTED_SUMMARY = [
    ("SN01", 4, 31.0, 32.0, 0.5, 3, 6, 102.0, 104.0, 8.5, 2, False),
    ("SN02", 6, None, None, None, 0, 5, None, None, None, 0, True),
    ("SN03", 5, 25.0, 25.0, 0.125, 1, None, None, None, None, None, True),
    ("SN04", 6, 30.0, 30.0, 0.5, 3, None, None, None, None, None, False),
    ("SN06", -4, None, None, None, 0, None, None, None, None, None, False),
    ("SN07", 5, 29.0, 29.0, 0.5, 1, None, None, None, None, None, True),
    ("SN08", 5, 29.0, 29.0, 0.5, 1, None, None, None, None, None, False),
    (None, 4, None, None, None, 0, None, None, None, None, None, False),
    ("SN10", 4, None, None, None, 0, 5, 110.0, 110.0, 10.0, 1, True),
    ("SN11", 4, None, None, None, 0, 9, None, None, None, 0, True),
]

EXPECTED_INTERVALS = 20
EXPECTED_DETAIL_A = 9
EXPECTED_DETAIL_B = 5


def marker_payloads() -> list[dict]:
    return [
        {"serial_no": s, "process": p, "event_type": e, "event_time_str": DAY + t,
         "equipment_id": eq, "reason": r}
        for s, p, e, t, eq, r in MARKERS
    ]


def sensor_a_payloads() -> list[dict]:
    return [
        {"sensor_id": "A", "event_time_str": DAY + t, "value_temp": temp, "value_vibration": vib,
         "unit": unit, "status": status}
        for t, temp, vib, unit, status in SENSOR_A
    ]


def sensor_b_payloads() -> list[dict]:
    return [
        {"sensor_code": "B-01", "ts_str": DAY + t, "pressure": p, "current": c, "line": line,
         "status": status}
        for t, p, c, line, status in SENSOR_B
    ]
