"""Builders for small input tables with edge-case rows and hot keys.

All data is synthetic, including the users, links, reviews, chat messages and malformed values.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.frames import make_arrow_table

START_TIME = datetime(2024, 6, 1, tzinfo=timezone.utc)
BASE_ID = 9_000_000_000
HUB_ID = BASE_ID + 1
USER_IDS = [7, 85, *range(HUB_ID, HUB_ID + 70)]
GROUPS = [
    "giant",
    "Giant",
    "twin_a",
    "twin_b",
    "ёлка",
    "",
    *(f"club_{n}" for n in range(12)),
]
CITIES = [
    "Other",
    "",
    " ",
    "Яр",
    "яр",
    "Яр ",
    "Ёж",
    "Aa",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    None,
]
BIRTHDAYS = [
    *(
        "15.6.1990",
        "16.6.1990",
        "01.01.2000",
        "29.2.2000",
        "3.3.1971",
        "15.6.2024",
        "16.6.2024",
        "1.1.0001",
    ),
    *(
        "31.2.1990",
        "01.01.90",
        "15.12",
        "1990-06-15",
        " 1.1.1990",
        "1.1.1990\n",
        "1.1.0000",
        "0.1.1990",
        "",
        None,
    ),
]
URLS = [
    *(f"https://img{n % 3}.example/p{n}/{n % 5}.jpg?w={n % 2}" for n in range(14)),
    *(
        "https://img1.example/a.jpg?from=feed/top",
        "https://img1.example/A.JPG",
        "https://bare.example",
        "no-scheme",
    ),
    *("https://img2.example/folder/", "", *["https://img0.example/blank.jpg"] * 9),
]
WEIGHTS = [
    ("хорошо", 2.0, 0.0, -1.0),
    ("плохо", -1.0, 0.0, 2.0),
    ("так", 0.0, 1.5, 0.0),
    ("ничья", 1.0, 1.0, 1.0),
    ("огромно", 900.0, 0.0, 890.0),
    ("10", 0.25, 0.0, 0.5),
]
NO_BREAK = "\N{NO-BREAK SPACE}"
THIN = "\N{THIN SPACE}"
TEXTS = [
    *(
        None,
        "",
        " \t\r\n",
        "...",
        "A. . B",
        "NULL",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "a,b\r\nc\rd\n",
        " так ",
        "Ничья!",
    ),
    *(
        "Огромно огромно.",
        f"{THIN}Плохо{NO_BREAK}так…  хорошо?!\r\n10_10",
        "х " * 511 + "хорошо плохо плохо.",
    ),
]
MESSAGES = [
    "Привет",
    "Пока",
    "/help",
    "/help",
    "привет",
    "/help ",
    "Пока\n",
    "Пpивет",
    "",
    None,
]


def _random_timestamp(dice: random.Random, hours: int = 60) -> datetime:
    return START_TIME + timedelta(minutes=10 * dice.randrange(6 * hours))


def _shuffle_with_duplicates(dice: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows shuffled, with some duplicated once and one repeated many times."""
    rows = rows + dice.sample(rows, len(rows) // 8) + [dice.choice(rows)] * 10
    return dice.sample(rows, len(rows))


def _simulate_fetches(dice: random.Random, rows: list[tuple]) -> list[tuple]:
    return _shuffle_with_duplicates(
        dice,
        [(BASE_ID + i, *row) for i, row in enumerate(dice.sample(rows, len(rows)))],
    )


def run_requests(dice: random.Random) -> list[tuple]:
    pairs = [
        ("giant", "giant"),
        ("giant", None),
        (None, None),
        ("GIANT", "giant"),
        ("twin_a", "twin_b"),
    ]
    pairs += (
        [("club_1", "giant")] * 8
        + [("giant", name) for name in GROUPS]
        + [("failed", "empty")]
    )
    pairs += [tuple(dice.sample(GROUPS, 2)) for _ in range(10)]
    links = [
        f"https://social.example/album{owner}_{album}"
        for owner in (-7, 3)
        for album in (1, 2, 3, 4, 99)
    ]
    links += [
        None,
        "",
        "album5",
        "album-07_001_x",
        "a/album-7_2/",
        "album6_1?x",
        "album+3_+1",
        f"album8_{2**63}",
    ]
    return [(BASE_ID + n, *pair, links[n % len(links)]) for n, pair in enumerate(pairs)]


def member_pages(dice: random.Random) -> list[tuple]:
    def make_items(user_ids: list[int]) -> list:
        cities = [None, *({"title": title} for title in CITIES)]
        sexes = [1, 1, 2, 2, 0, 7, None]
        profiles = [
            (user_id, dice.choice(sexes), dice.choice(BIRTHDAYS), dice.choice(cities))
            for user_id in user_ids
        ]
        return [*profiles, None, (None, 1, None, None)]

    shared_user_ids = dice.sample(USER_IDS, 9)
    pages = [
        ("twin_a", 0, 9, make_items(shared_user_ids)),
        ("twin_b", 0, 9, make_items(shared_user_ids)),
        ("failed", 0, None, None),
    ]
    pages += [
        ("empty", 0, 0, []),
        ("negative", 0, -5, None),
        ("single", 0, 1, make_items([7])),
    ]
    for group, offset in [("giant", 1000 * n) for n in (0, 1, 2, 4, 5)] + [
        (name, 0) for name in GROUPS[4:]
    ]:
        for _ in range(dice.randint(1, 3)):
            items = make_items([HUB_ID, *dice.choices(USER_IDS, k=dice.randint(2, 25))])
            pages.append(
                (
                    group,
                    offset,
                    dice.choice([None, 20, 1000, 4001]),
                    dice.choice([items] * 4 + [None]),
                )
            )
    return _simulate_fetches(
        dice, [(*page[:3], _random_timestamp(dice, 2), page[3]) for page in pages]
    )


def friend_lists(dice: random.Random) -> list[tuple]:
    rows = [
        (HUB_ID, [None] * 9_990 + USER_IDS[5:30], None),
        (7, None, None),
        (85, [None], None),
    ]
    for user_id in dice.choices(USER_IDS[3:], k=90):
        friends = dice.choices(
            [*USER_IDS, None, user_id, user_id, BASE_ID + 500, *[HUB_ID] * 20],
            k=dice.randrange(7),
        )
        rows.append(
            (user_id, friends, dice.choice([None] * 6 + ["profile is closed", ""]))
        )
    return _simulate_fetches(
        dice,
        [
            (user_id, _random_timestamp(dice), friends, error)
            for user_id, friends, error in rows
        ],
    )


def album_pages(dice: random.Random) -> list[tuple]:
    def make_items() -> list:
        return [
            None,
            *(
                (
                    dice.choice([None, *range(1, 11)]),
                    dice.choice([None, -1, 0, 3, 8, 2001]),
                )
                for _ in range(7)
            ),
        ]

    pages = [(owner, make_items()) for owner in (-7, -7, -7, 3, 3, 5, 9)] + [
        (6, None),
        (8, []),
    ]
    return _simulate_fetches(
        dice, [(owner, _random_timestamp(dice), items) for owner, items in pages]
    )


def photo_pages(dice: random.Random) -> list[tuple]:
    def make_photo() -> tuple | None:
        sizes = dice.choices(
            [None, (None,), *((url,) for url in URLS)], k=dice.randrange(4)
        )
        return dice.choice([(sizes,)] * 8 + [(None,), None])

    pages = []
    for _ in range(40):
        items = dice.choice(
            [[make_photo() for _ in range(dice.randrange(9))]] * 5 + [None]
        )
        album_key = (dice.choice([-7, -7, 3, 5, 4]), dice.randint(1, 4))
        pages.append(
            (
                *album_key,
                dice.choice([0, 0, 1000, 3000]),
                _random_timestamp(dice),
                items,
            )
        )
    return _simulate_fetches(dice, pages)


def photo_fetches(dice: random.Random) -> list[tuple]:
    fetches = []
    for url in dice.choices(URLS[3:], k=45):
        start, content = _random_timestamp(dice, 4), dice.choice(
            [None, None, b"", dice.randbytes(dice.randint(1, 30))]
        )
        end = dice.choice(
            [
                None,
                *(
                    start + timedelta(microseconds=n)
                    for n in (250_000, 350_000, 1_234_567)
                ),
            ]
        )
        error = dice.choice(["timed out", None]) if content is None else None
        fetches.append(
            (dice.choice([-7, 3]), dice.randint(1, 9), url, start, end, error, content)
        )
    return _simulate_fetches(dice, fetches)


def films(_dice: random.Random) -> list[tuple]:
    titles = ["Один", "Один", 'Два, или "три"', " четыре\r\nпять ", "", "Шесть"]
    return [
        (film_id, title, f"https://films.example/{film_id}/%s/")
        for film_id, title in enumerate(titles, 1)
    ]


def _random_text(dice: random.Random) -> str:
    words = ["Хорошо", "ПЛОХО", "так", "ничья", "слово", "10", ".", "!", "?"]
    return " ".join(dice.choices(words, k=dice.randint(1, 25)))


def review_pages(dice: random.Random) -> list[tuple]:
    def make_review_html() -> str:
        good_style, bad_style = (dice.choice(["", "", ' style=""']) for _ in range(2))
        parts = [
            f'<p class="big sub_title">{dice.choice(["", "Раз, &quot;два&quot;", "Три"])}</p>',
            f"<table><tr><td>{dice.choice([_random_text(dice)] * 3 + TEXTS[1:4])}</td></tr></table>",
            f'<li id="li_good_1_a"{good_style}>+</li>',
            f'<li id="li_bad1_a"{bad_style}>-</li>',
        ]
        return f'<div class="reviewItem">{"".join(part for part in parts if dice.random() < 0.93)}</div>'

    def make_page_html(total: str, n_reviews: int) -> str:
        return f'<li class="all">Всего: <b>{total}</b></li>' + "".join(
            make_review_html() for _ in range(n_reviews)
        )

    pages = [
        (1, 1, make_page_html("401", 20)),
        (1, 1, None),
        (1, 2, None),
        (1, 4, make_page_html("401", 12)),
        (2, 1, make_page_html("200", 5)),
    ]
    pages += [
        (3, 1, make_page_html("1 000", 6)),
        (4, 2, make_page_html("4", 4)),
        (5, 1, make_page_html("0", 3)),
        (99, 1, make_page_html("2", 2)),
    ]
    pages += [(6, 1, "<form>Are you a robot?</form>")]
    return _simulate_fetches(
        dice,
        [
            (film_id, page_number, _random_timestamp(dice), html)
            for film_id, page_number, html in pages
        ],
    )


def review_feed(dice: random.Random) -> list[tuple]:
    versions = []
    for i, text in enumerate([*TEXTS, *(_random_text(dice) for _ in range(45))]):
        latest_revision = dice.choice([1, 1, 3])
        for revision in range(1, latest_revision + 1):
            film_id = dice.choice([1, 1, 1, 2, 3, 4, 5, 99])
            label = dice.choice([1, 0, -1, None])
            revision_text = text if revision == latest_revision else _random_text(dice)
            versions.append(
                (
                    BASE_ID + i,
                    revision,
                    film_id,
                    _random_timestamp(dice),
                    dice.choice(TEXTS),
                    revision_text,
                    label,
                )
            )
    return _shuffle_with_duplicates(dice, versions)


def word_weights(_dice: random.Random) -> list[tuple]:
    return WEIGHTS


def chapters(_dice: random.Random) -> list[tuple]:
    texts = [
        None,
        "",
        "I",
        "IV\n",
        "X-XII, MIX; MCMXCIV.",
        "X-XII, MIX; MCMXCIV.",
        "IIII xiv V2 II_b Moscow ХХ XXвек",
    ]
    texts += [
        "\N{GRINNING FACE}XL\tMMMCMXCIX MMMM",
        "V\N{COMBINING ACUTE ACCENT} \N{SUPERSCRIPT TWO}V",
    ]
    texts += ["\N{MATHEMATICAL BOLD CAPITAL A}V V\N{MATHEMATICAL BOLD CAPITAL A} (CD)"]
    return list(enumerate(texts, BASE_ID))


def bot_messages(dice: random.Random) -> list[tuple]:
    senders = [None, (None,), *[(1,)] * 6, *((sender_id,) for sender_id in range(2, 8))]
    content_types = ["text"] * 8 + ["photo", "Text", None]
    messages = [
        (
            BASE_ID + i,
            dice.choice([-1, 1]),
            dice.choice(senders),
            dice.choice(content_types),
            dice.choice(MESSAGES),
        )
        for i in range(400)
    ]
    return _shuffle_with_duplicates(
        dice, [(*message, _random_timestamp(dice)) for message in messages]
    )


TABLE_BUILDERS = (
    *(
        run_requests,
        member_pages,
        friend_lists,
        album_pages,
        photo_pages,
        photo_fetches,
    ),
    *(films, review_pages, review_feed, word_weights, chapters, bot_messages),
)


def write_all(output_dir: Path, seed: int = 1) -> None:
    """Write every table as a Parquet file."""
    for builder in TABLE_BUILDERS:
        pq.write_table(
            make_arrow_table(builder.__name__, builder(random.Random(seed))),
            output_dir / f"{builder.__name__}.parquet",
        )
