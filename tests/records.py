"""Small nested user records built in the tests (all content made up)."""

from __future__ import annotations

import datetime as dt

from starforge.schema import USER_RECORD_SCHEMA

LANDED = dt.datetime(2024, 2, 1, 12, 0)


def post(post_id, text="t", location="Oslo", ts="2024-01-07T09:30:00", shares=1, tags=None,
         reactions=None, comments=None):
    return {
        "post_id": post_id,
        "post_text": text,
        "location": location,
        "timestamp": ts,
        "shares": shares,
        "tags": tags,
        "reactions": reactions,
        "comments": comments,
    }


def comment(text, user_id, ts):
    return {"comment": text, "user_id": user_id, "timestamp": ts}


def record(user_id, posts=None, username="name", email="a@example.test", age="30",
           created="2023-05-01T08:00:00", source="f1.json", landed=LANDED, gender="F", name="N"):
    return {
        "user_id": user_id,
        "username": username,
        "name": name,
        "gender": gender,
        "email": email,
        "age": age,
        "date_created": created,
        "posts": posts,
        "source_file": source,
        "landed_at": landed,
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, USER_RECORD_SCHEMA)
