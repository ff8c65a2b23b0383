"""Explicit schemas for the input tables. Schema inference is never used.

In tables whose first column is ``fetch_id``, a later fetch of the same resource has a higher ID, and rows with the
same ID are duplicates. A null ``items``, ``html`` or ``content`` indicates a failed fetch.
"""

SCHEMAS = {
    "run_requests": "request_id bigint, group_a string, group_b string, album_url string",
    "member_pages": (
        "fetch_id bigint, group_id string, page_offset int, total_count bigint, fetched_at timestamp, "
        "items array<struct<id: bigint, sex: int, bdate: string, city: struct<title: string>>>"
    ),
    "friend_lists": "fetch_id bigint, user_id bigint, fetched_at timestamp, items array<bigint>, error string",
    "album_pages": (
        "fetch_id bigint, owner_id bigint, fetched_at timestamp, items array<struct<id: bigint, size: int>>"
    ),
    "photo_pages": (
        "fetch_id bigint, owner_id bigint, album_id bigint, page_offset int, fetched_at timestamp, "
        "items array<struct<sizes: array<struct<url: string>>>>"
    ),
    "photo_fetches": (
        "fetch_id bigint, owner_id bigint, album_id bigint, url string, started_at timestamp, "
        "ended_at timestamp, error string, content binary"
    ),
    "films": "film_id bigint, film string, url string",
    "review_pages": "fetch_id bigint, film_id bigint, page int, fetched_at timestamp, html string",
    "review_feed": (
        "review_id bigint, revision int, film_id bigint, written_at timestamp, title string, text string, "
        "mark int"
    ),
    "word_weights": "token string, w_positive double, w_neutral double, w_negative double",
    "chapters": "doc_id bigint, text string",
    "bot_messages": (
        "message_id bigint, chat_id bigint, from_user struct<id: bigint>, content_type string, text string, "
        "sent_at timestamp"
    ),
}
