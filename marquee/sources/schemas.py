"""Declared schemas of the ticketing tables.

Every scan uses these ``StructType`` objects; nothing is inferred.  Money is
DECIMAL(10,2) in LKR, timestamps are TIMESTAMP_NTZ and ids are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
D, TS, MONEY = T.DateType(), T.TimestampNTZType(), T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "seat_types": _struct(
        ("id", L), ("name", S), ("base_price_lkr", MONEY), ("color_code", S), ("description", S)
    ),
    "halls": _struct(
        ("id", L), ("name", S), ("hall_type", S), ("capacity", I), ("rows_count", I),
        ("cols_count", I), ("is_active", B),
    ),
    "seats": _struct(
        ("id", L), ("hall_id", L), ("seat_number", S), ("row_label", S), ("col_number", I),
        ("seat_type_id", L),
    ),
    "movies": _struct(
        ("id", L), ("title", S), ("title_sinhala", S), ("poster_url", S), ("backdrop_url", S),
        ("description", S), ("genre", S), ("duration_mins", I), ("language", S), ("country", S),
        ("release_date", D), ("age_rating", S), ("director", S), ("cast", S), ("trailer_url", S),
        ("status", S), ("is_deleted", B), ("created_at", TS),
    ),
    "users": _struct(
        ("id", L), ("full_name", S), ("email", S), ("phone", S), ("role_id", L), ("created_at", TS)
    ),
    "showtimes": _struct(
        ("id", L), ("movie_id", L), ("hall_id", L), ("show_date", D), ("start_time", S),
        ("end_time", S), ("is_active", B), ("created_at", TS),
    ),
    "seat_holds": _struct(
        ("id", L), ("showtime_id", L), ("seat_id", L), ("session_id", S), ("expires_at", TS),
        ("created_at", TS),
    ),
    "bookings": _struct(
        ("id", L), ("booking_ref", S), ("user_id", L), ("showtime_id", L),
        ("total_amount_lkr", MONEY), ("booking_status", S), ("payment_status", S),
        ("booking_source", S), ("customer_name", S), ("customer_email", S),
        ("customer_phone", S), ("created_at", TS),
    ),
    "booking_seats": _struct(("id", L), ("booking_id", L), ("seat_id", L), ("price_lkr", MONEY)),
    "payments": _struct(
        ("id", L), ("booking_id", L), ("payment_method", S), ("transaction_ref", S),
        ("amount_lkr", MONEY), ("payment_status", S), ("paid_at", TS),
    ),
    "audit_logs": _struct(
        ("id", L), ("user_id", L), ("action", S), ("details", S), ("ip_address", S),
        ("created_at", TS),
    ),
    "commands": _struct(
        ("command_id", L), ("ts", TS), ("received_at", TS), ("kind", S), ("showtime_id", L),
        ("seat_list", S), ("session_id", S), ("user_id", L), ("booking_source", S),
        ("customer_name", S), ("customer_email", S), ("customer_phone", S),
        ("payment_method", S), ("booking_id", L),
    ),
}

# The twelve tables in load order (dimensions first, then facts and the request log).
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns the schema declares NOT NULL, per table (besides the primary key ``id``).
REQUIRED: dict[str, tuple[str, ...]] = {
    "seat_types": ("id", "name", "base_price_lkr"),
    "halls": ("id", "name", "hall_type", "capacity", "rows_count", "cols_count"),
    "seats": ("id", "hall_id", "seat_number", "row_label", "col_number", "seat_type_id"),
    "movies": ("id", "title", "poster_url", "genre", "duration_mins", "language"),
    "users": ("id", "full_name", "email", "phone", "role_id"),
    "showtimes": ("id", "movie_id", "hall_id", "show_date", "start_time", "end_time"),
    "seat_holds": ("id", "showtime_id", "seat_id", "session_id", "expires_at"),
    "bookings": (
        "id", "booking_ref", "showtime_id", "total_amount_lkr", "customer_name",
        "customer_email", "customer_phone",
    ),
    "booking_seats": ("id", "booking_id", "seat_id", "price_lkr"),
    "payments": ("id", "booking_id", "payment_method", "transaction_ref", "amount_lkr"),
    "audit_logs": ("id", "action"),
}

# Character limits checked by the data-quality scan (name, e-mail, phone, seat label,
# title, genre, language, status, reference, session, action and address columns).
MAX_LENGTH: dict[str, dict[str, int]] = {
    "seat_types": {"name": 50, "color_code": 20, "description": 255},
    "halls": {"name": 50, "hall_type": 50},
    "seats": {"seat_number": 10, "row_label": 5},
    "movies": {
        "title": 150, "title_sinhala": 150, "genre": 100, "language": 50, "country": 50,
        "age_rating": 10, "director": 100, "cast": 255, "status": 20,
    },
    "users": {"full_name": 100, "email": 120, "phone": 20},
    "seat_holds": {"session_id": 100},
    "bookings": {
        "booking_ref": 30, "booking_status": 20, "payment_status": 20, "booking_source": 20,
        "customer_name": 100, "customer_email": 120, "customer_phone": 20,
    },
    "payments": {"payment_method": 50, "transaction_ref": 100, "payment_status": 20},
    "audit_logs": {"action": 100, "ip_address": 45},
}

# Unique keys besides ``id``: table -> list of column tuples.
UNIQUE_KEYS: dict[str, list[tuple[str, ...]]] = {
    "halls": [("name",)],
    "seat_types": [("name",)],
    "users": [("email",)],
    "bookings": [("booking_ref",)],
    "seats": [("hall_id", "seat_number")],
    "seat_holds": [("showtime_id", "seat_id")],
}

# Foreign keys: (table, column, parent table).  Parent key is always ``id``.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("seats", "hall_id", "halls"),
    ("seats", "seat_type_id", "seat_types"),
    ("showtimes", "movie_id", "movies"),
    ("showtimes", "hall_id", "halls"),
    ("seat_holds", "showtime_id", "showtimes"),
    ("seat_holds", "seat_id", "seats"),
    ("bookings", "user_id", "users"),
    ("bookings", "showtime_id", "showtimes"),
    ("booking_seats", "booking_id", "bookings"),
    ("booking_seats", "seat_id", "seats"),
    ("payments", "booking_id", "bookings"),
    ("audit_logs", "user_id", "users"),
]

# Role names are fixed by the application: id -> name.
ROLE_NAMES: dict[int, str] = {1: "CUSTOMER", 2: "CASHIER", 3: "ADMIN"}
