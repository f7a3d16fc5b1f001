"""SQL expressions and subqueries shared by the jobs' plain-SQL statements."""

from __future__ import annotations

REPORT = """source, flight_id, icao24, origin_country, event_time, latitude, longitude,
    altitude_ft, speed_kmh, heading_deg, status, origin, destination"""
MAP_COLUMNS = "flight_id, source, latitude, longitude, altitude_ft, speed_kmh, status, origin, destination, event_time"

HAS_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
HAS_FIX = f"event_time IS NOT NULL AND {HAS_POSITION}"
IN_REGION = "latitude BETWEEN 6 AND 37 AND longitude BETWEEN 68 AND 98"
HAS_KNOWN_FLIGHT_ID = "flight_id NOT IN ('', 'UNKNOWN')"
HAS_FLIGHT_PHASE = "status IN ('climbing', 'en_route', 'descending')"
AIRLINE = "substring(flight_id, 1, 2)"
EVENT_DATE = "CAST(make_timestamp(epoch_us(event_time)) AS DATE)"

IN_BOX = """coalesce(latitude BETWEEN lat_min AND lat_max AND CASE
    WHEN lon_min > lon_max THEN longitude >= lon_min OR longitude <= lon_max
    WHEN lon_min <= lon_max THEN longitude BETWEEN lon_min AND lon_max END, false)"""

# Mean speed rounded to one decimal, half away from zero. Integer arithmetic keeps ties exact.
MEAN_SPEED = """CAST(sign(sum(speed_kmh)) * ((20 * abs(sum(speed_kmh)) + count(speed_kmh))
    // nullif(2 * count(speed_kmh), 0)) AS DOUBLE) / 10"""


def window(minutes: int, timestamp: str = "event_time") -> str:
    window_us = minutes * 60_000_000
    return f"make_timestamptz(epoch_us({timestamp}) - (epoch_us({timestamp}) % {window_us} + {window_us}) % {window_us})"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def angle(a: str, b: str) -> str:
    """Build SQL for the central angle between two rows or structs with ``latitude`` and ``longitude`` fields."""
    squared_norms = (
        " + ".join(
            f"pow({p} {sign} {q}, 2)" for p, q in zip(unit_vector(a), unit_vector(b))
        )
        for sign in ("-", "+")
    )
    return "(2 * atan2(sqrt({}), sqrt({})))".format(*squared_norms)


def km(a: str, b: str) -> str:
    return f"(6371 * {angle(a, b)})"


def nearest_airport(point: str, radius_km: int) -> str:
    distance = km(point, "airport")
    return f"(SELECT first(code ORDER BY {distance}, code) FROM airports airport WHERE {distance} <= {radius_km})"


def unit_vector(point: str) -> tuple[str, str, str]:
    lat = f"radians({point}.latitude)"
    lon = f"radians({point}.longitude)"
    return f"(cos({lat}) * cos({lon}))", f"(cos({lat}) * sin({lon}))", f"sin({lat})"


def with_arc_position(relation: str) -> str:
    """Build a subquery that adds ``arc_lat`` and ``arc_lon`` at fraction ``f`` of the arc from struct ``a`` to ``b``."""
    x, y, z = (
        f"sin((1 - f) * d) * {p} + sin(f * d) * {q}"
        for p, q in zip(unit_vector("a"), unit_vector("b"))
    )
    return f"""(
        SELECT *,
               CASE WHEN f IS NULL OR d >= pi() - 1e-6 THEN NULL WHEN d < 1e-6 THEN a.latitude
                    ELSE degrees(atan2(z, sqrt(x * x + y * y))) END AS arc_lat,
               CASE WHEN f IS NULL OR d >= pi() - 1e-6 THEN NULL WHEN d < 1e-6 THEN a.longitude
                    ELSE degrees(atan2(y, x)) END AS arc_lon
        FROM (SELECT *, {x} AS x, {y} AS y, {z} AS z FROM (SELECT *, {angle("a", "b")} AS d FROM {relation}))
    )"""


def with_airports(relation: str) -> str:
    """Build a subquery that left-joins origin and destination airport coordinates as structs ``a`` and ``b``."""
    return f"""(
        SELECT r.*, struct_pack(o.latitude, o.longitude) AS a, struct_pack(t.latitude, t.longitude) AS b
        FROM {relation} r LEFT JOIN airports o ON o.code = r.origin LEFT JOIN airports t ON t.code = r.destination
    )"""


def deduplicated_history(condition: str) -> str:
    """Build a subquery of history rows matching ``condition``, keeping the highest ID per flight and event time."""
    return f"""(
        SELECT * FROM flight_history WHERE event_time IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY flight_id, event_time ORDER BY id DESC) = 1
    )"""


def with_run_number(
    relation: str,
    keys: str,
    same: str = "0",
    minutes: int = 30,
    order: str = "event_time, id",
) -> str:
    """Sessionize ``relation`` by ``keys``, incrementing ``run`` when a gap exceeds ``minutes`` or ``same`` changes."""
    window_spec = f"(PARTITION BY {keys} ORDER BY {order})"
    return f"""(
        SELECT *, sum(opens) OVER {window_spec} AS run
        FROM (
            SELECT *, CASE WHEN {seconds_between("lag(event_time) OVER w", "event_time")} <= {minutes * 60}
                            AND lag({same}) OVER w = {same} THEN 0 ELSE 1 END AS opens
            FROM {relation} WINDOW w AS {window_spec}
        )
    )"""


def instant(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""try_cast(CASE WHEN regexp_full_match({text}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN {text}
        WHEN regexp_full_match({text}, '{pattern}') THEN {text} || 'Z' END AS TIMESTAMPTZ)"""


def json_number(document: str, path: str) -> str:
    is_number = f"json_type({document}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN CAST(json_extract({document}, '{path}') AS DOUBLE) END"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def _json_string(key: str) -> str:
    return f"json_extract_string(document, '$.{key}')"


def _json_int(key: str) -> str:
    return f"CASE WHEN json_type(document, '$.{key}') IN ('BIGINT', 'UBIGINT') THEN try_cast({_json_string(key)} AS INT) END"


BELONGS_TO_PLAN = f"""r.flight_id = p.flight_id AND r.origin = p.origin AND r.destination = p.destination
    AND {seconds_between("p.planned_at", "r.event_time")} BETWEEN -30 * 60 AND 6 * 3600"""

TRACKS = deduplicated_history(f"{HAS_KNOWN_FLIGHT_ID} AND {HAS_POSITION}")

DECODED_REPORTS = f"""(
    SELECT message_id, topic_partition, topic_offset, published_at, document,
           {_json_string("source")} AS source, {_json_string("flight_id")} AS flight_id, {_json_string("icao24")} AS icao24,
           {_json_string("origin_country")} AS origin_country, {_json_string("timestamp")} AS "timestamp",
           {json_number("document", "$.latitude")} AS latitude, {json_number("document", "$.longitude")} AS longitude,
           {_json_int("altitude_ft")} AS altitude_ft, {_json_int("speed_kmh")} AS speed_kmh,
           {_json_int("heading_deg")} AS heading_deg, {_json_string("status")} AS status, {_json_string("origin")} AS origin,
           {_json_string("destination")} AS destination, {instant(_json_string("timestamp"))} AS event_time
    FROM (SELECT *, {json_object("sent")} AS document FROM (SELECT *, try(decode(value)) AS sent FROM report_messages))
)"""


def live_counts(reports: str) -> str:
    return f"""
        SELECT {window(1)} AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
               status, count(*) AS flight_count
        FROM {reports} WHERE event_time IS NOT NULL GROUP BY window_start, status
    """


def airline_perf(reports: str) -> str:
    return f"""
        SELECT {window(2)} AS window_start, window_start + INTERVAL 2 MINUTE AS window_end, {AIRLINE} AS airline,
               count(*) AS updates, {MEAN_SPEED} AS avg_speed_kmh, max(altitude_ft) AS max_altitude_ft
        FROM {reports} WHERE event_time IS NOT NULL GROUP BY window_start, airline
    """


def airport_traffic(reports: str) -> str:
    return f"""
        SELECT {window(1)} AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
               origin, count(*) AS departures
        FROM {reports} WHERE event_time IS NOT NULL AND origin IS NOT NULL GROUP BY window_start, origin
    """


def union_aggregates(reports: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT 'airline_perf', * FROM ({airline_perf(reports)})
            UNION ALL SELECT 'live_counts', *, NULL, NULL FROM ({live_counts(reports)})
            UNION ALL SELECT 'airport_traffic', *, NULL, NULL FROM ({airport_traffic(reports)})
        ) AS stacked(figure, window_start, window_end, dimension, messages, avg_speed_kmh, max_altitude_ft)
    """


VALIDATED_AGGREGATES = f"""(
    SELECT *, CASE WHEN dimension IS NULL THEN 'null_key'
                   WHEN length(dimension) > if(figure = 'live_counts', 20, 5) THEN 'too_long'
                   WHEN messages > 2147483647 OR abs(avg_speed_kmh) >= 100000 THEN 'overflow' END AS reason
    FROM ({union_aggregates(DECODED_REPORTS)})
)"""

PARSED_SNAPSHOTS = f"(SELECT *, {json_object('body')} AS document FROM feed_snapshots)"

STATE_VECTORS = f"""(
    SELECT snapshot_id, CAST(place - 1 AS INT) AS state_index, observed_at,
           state ->> '$[0]' AS icao24, state ->> '$[1]' AS callsign, state ->> '$[2]' AS origin_country,
           {json_number("state", "$[5]")} AS longitude, {json_number("state", "$[6]")} AS latitude,
           {json_number("state", "$[7]")} AS altitude_m, {json_number("state", "$[9]")} AS speed_ms,
           {json_number("state", "$[10]")} AS heading
    FROM (
        SELECT snapshot_id, observed_at, unnest(states) AS state, generate_subscripts(states, 1) AS place
        FROM (SELECT *, json_extract(document, '$.states[*]') AS states FROM {PARSED_SNAPSHOTS} WHERE http_status < 400)
    )
)"""
