"""Declared schemas and keys of the seven network tables."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("id", LONG), ("username", STRING), ("created_at", TS))
PHOTOS = _schema(("id", LONG), ("user_id", LONG), ("image_url", STRING), ("created_dat", TS))
LIKES = _schema(("user_id", LONG), ("photo_id", LONG), ("created_at", TS))
COMMENTS = _schema(
    ("id", LONG), ("comment_text", STRING), ("user_id", LONG), ("photo_id", LONG), ("created_at", TS)
)
TAGS = _schema(("id", LONG), ("tag_name", STRING), ("created_at", TS))
PHOTO_TAGS = _schema(("photo_id", LONG), ("tag_id", LONG))
FOLLOWS = _schema(("follower_id", LONG), ("followee_id", LONG), ("created_at", TS))
SHARES = _schema(("user_id", LONG), ("photo_id", LONG), ("created_at", TS))
PROFILES = _schema(("user_id", LONG), ("birth_date", T.DateType()), ("gender", STRING), ("location", STRING))

# Table name -> declared schema, in the order reports list the tables.
SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "photos": PHOTOS,
    "likes": LIKES,
    "comments": COMMENTS,
    "tags": TAGS,
    "photo_tags": PHOTO_TAGS,
    "follows": FOLLOWS,
}

# Feeds that not every network delivers; only the analyses that need them read them.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {"shares": SHARES, "profiles": PROFILES}

# Table name -> the columns that identify a row.
KEYS: dict[str, tuple[str, ...]] = {
    "users": ("id",),
    "photos": ("id",),
    "likes": ("user_id", "photo_id"),
    "comments": ("id",),
    "tags": ("id",),
    "photo_tags": ("photo_id", "tag_id"),
    "follows": ("follower_id", "followee_id"),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
