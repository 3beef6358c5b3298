"""Edge-case input tables for the tests. All names, keys and corrupted values are synthetic."""

import csv
import io
from itertools import accumulate
from random import Random

from creditroll.schema import FEED_COLUMNS, FEED_HEADER
from tests.support import make_feed_row, make_update_row

HOT_TITLE, HOT_PERSON = 1, 1
LARGE_ID_OFFSET = 2**33

MISSING_VALUES = [None, "", r"\N"]
TEXTS = [
    "Night Train",
    "night  train ",
    " Padded ",
    "None",
    " ",
    'Say "Cheese", Please',
    "back\\slash\\",
    r"a\Nb",
    "Ünïcode-Straße 2",
    "Поезд",
    "夜汽車",
    "～ wave",
    "🎬 clap",
    "#1",
    "x" * 129,
]
WHOLE_NUMBERS = ["0", "1", "1.0", "001", "2", "3", "90", "90.0"]
INVALID_NUMBERS = [
    "n/a",
    "1,204",
    "-1",
    "+1",
    " 1",
    "1.00",
    "1.",
    "1e3",
    "1234567890",
    "٣",
]
VOTES = ["7", "50000", "50001", "50001.0", "999999999"]
RATINGS = ["1", "7", "7.0", "7.25", "7.250", "9.9"]
GENRE_LISTS = [
    "Drama",
    "Drama,Comedy",
    "Comedy,Comedy",
    "Noir, Drama",
    ",",
    r"War,\N",
    "y" * 129,
]
PROFESSION_LISTS = [
    "actor",
    "actor,writer",
    "writer,,grip",
    " actor",
    "director,director",
]
CHARACTERS = [
    '["A"]',
    '["A","B"]',
    '["A, the Elder","B"]',
    "[]",
    "x",
    "Self",
    '["[x]","\\"Q\\""]',
]
ROLES = [
    "actor",
    "actress",
    "director",
    "director",
    "writer",
    "Director",
    "grip,gaffer",
]
TYPES = ["movie", "movie", "movie", "Movie", "series"]


def generate_edge_case_tables() -> dict[str, list]:
    rng = Random(7)
    return {
        "catalog_feed": _generate_feed(rng),
        "feed_updates": _generate_updates(rng),
        "feed_lines": _generate_archived_lines(rng),
        **_generate_stored_catalog(rng),
    }


def format_csv_line(fields: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _pick_skewed_key(rng: Random, hot_key: int, keys: range) -> int:
    return hot_key if rng.random() < 1 / 3 else rng.choice(keys)


def _generate_feed_values(rng: Random) -> dict[str, str | None]:
    def pick(
        values: list, dirty_values: list = MISSING_VALUES, dirty_rate: float = 0.25
    ) -> str | None:
        return rng.choice(dirty_values if rng.random() < dirty_rate else values)

    def pick_number(values: list[str] = WHOLE_NUMBERS) -> str | None:
        return pick(values, MISSING_VALUES + INVALID_NUMBERS)

    def pick_keys(prefix: str) -> str | None:
        return pick(
            [f"{prefix}{rng.randrange(70)},{prefix}1", f"{prefix}1,, {prefix}2"]
        )

    title_key = f"tt{_pick_skewed_key(rng, HOT_TITLE, range(20, 60))}"
    person_key = f"nm{_pick_skewed_key(rng, HOT_PERSON, range(30, 55))}"
    return {
        "ordering_x": pick_number(),
        "title": pick(TEXTS, dirty_rate=0.03),
        "region": pick(["US", "None", "ELEVEN-LONG", "🎬" * 10], dirty_rate=0.5),
        "language": pick(["None"], dirty_rate=0.8),
        "types": pick(["dvd,tv", "None"], dirty_rate=0.7),
        "attributes": pick(["short title", "a,,b"]),
        "is_original_title": pick_number(),
        "tconst": pick([title_key], [*MISSING_VALUES, "TT1", " tt1", "xx1"], 0.1),
        "title_type": pick(TYPES, dirty_rate=0.03),
        "primary_title": pick(TEXTS, dirty_rate=0.03),
        "original_title": pick(TEXTS),
        "runtime_minutes": pick_number(),
        "genres": pick(GENRE_LISTS),
        "avg_rating": pick_number(RATINGS),
        "num_votes": pick_number(VOTES),
        "directors": pick_keys("nm"),
        "writers": pick_keys("nm"),
        "ordering_y": pick_number(),
        "nconst": pick([person_key], dirty_rate=0.03),
        "category": pick(ROLES, dirty_rate=0.03),
        "job": pick(TEXTS),
        "characters": pick(CHARACTERS),
        "primary_name": pick(TEXTS, dirty_rate=0.03),
        "birth_year": pick_number(),
        "death_year": pick_number(),
        "primary_professions": pick(PROFESSION_LISTS),
        "known_for_titles": pick_keys("tt"),
    }


def _generate_feed(rng: Random) -> list[dict]:
    """Generate shuffled feed rows with gaps in the line numbers and some duplicates."""
    rows = [_generate_feed_values(rng) for _ in range(500)]
    rows += rng.sample(rows, 30)
    rows.append(
        _generate_feed_values(rng) | {"num_votes": "5\n", "title": "two\nlines"}
    )
    line_numbers = accumulate(
        (rng.choice([1, 1, 9, LARGE_ID_OFFSET]) for _ in rows), initial=-5
    )
    feed_rows = [
        make_feed_row(line_no, **values) for line_no, values in zip(line_numbers, rows)
    ]
    return rng.sample(feed_rows, len(feed_rows))


def _generate_updates(rng: Random) -> list[dict]:
    """Generate updates with IDs out of delivery order, tied or null change times, and duplicates."""
    hours = [None, *range(0, 100, 7), 22.5, 23, 47]
    rows = [
        make_update_row(
            update_id,
            rng.choice([1, 2, 3, 5]),
            rng.choice(hours),
            **_generate_feed_values(rng),
        )
        for update_id in range(300)
    ]
    return rows + rng.sample(rows, 20)


def _generate_archived_lines(rng: Random) -> list[tuple]:
    """Generate interleaved archive lines from CSV files with a variety of headers."""
    feed_columns = list(FEED_COLUMNS)
    header_names = list(FEED_HEADER.values())
    layouts = {
        "plain.csv": (header_names, feed_columns, 120),
        "_re ordered+100%.csv": (header_names[::-1], feed_columns[::-1], 30),
        "renamed=ü.csv": (
            [name.replace("numVotes", "votes") for name in header_names],
            feed_columns,
            15,
        ),
        "sub/twice.csv": (
            [name.replace("region", "title") for name in header_names],
            feed_columns,
            15,
        ),
        "Short header.csv": (header_names[:25], feed_columns, 10),
        "0001": (header_names, feed_columns, 0),
    }
    files = {}
    for file_name, (header, columns, row_count) in layouts.items():
        rows = (_generate_feed_values(rng) for _ in range(row_count))
        lines = [format_csv_line([row[column] for column in columns]) for row in rows]
        if lines:
            unclosed_quote = "," * 26 + '"open'
            stray_quote = "," * 26 + 'a"b'
            lines += [
                "",
                "  ",
                lines[0],
                lines[0] + ",surplus",
                "cut,short",
                unclosed_quote,
                stray_quote,
            ]
            lines.append(format_csv_line(header))
        files[file_name] = [format_csv_line(header), *rng.sample(lines, len(lines))]
    files["blank start.csv"] = ["", *files["plain.csv"][:5]]

    file_order = [file_name for file_name, lines in files.items() for _ in lines]
    file_order = rng.sample(file_order, len(file_order))
    return [(3 * i, name, files[name].pop(0)) for i, name in enumerate(file_order)]


def _generate_stored_catalog(rng: Random) -> dict[str, list]:
    """Generate 40 titles and 40 people. Link tables also reference the deleted rows 41 and 42."""

    def to_id(number: int) -> int:
        return number if number % 2 else number + LARGE_ID_OFFSET

    stored_keys = range(1, 41)
    linked_keys = range(1, 43)
    texts = [*TEXTS, "", r"\N", "two\nlines", "return\r\n"]
    votes = [0, 50_000, LARGE_ID_OFFSET, LARGE_ID_OFFSET]
    choose = rng.choice

    credits = {(HOT_PERSON, content) for content in linked_keys}
    credits |= {(person, HOT_TITLE) for person in range(1, 39)}
    for content in linked_keys:
        candidates = [
            person
            for person in linked_keys
            if person % 6 == content % 6 and person != 40
        ]
        credits |= {
            (person, content) for person in rng.sample(candidates, rng.randint(0, 6))
        }
    characters = [None, [], ["A"], ["A", "A", "B"], ["", None, "a"]]
    title_keys = {
        (
            _pick_skewed_key(rng, HOT_TITLE, linked_keys),
            choose(texts),
            choose(["", "None", "US", "FR"]),
        )
        for _ in range(150)
    } | {(content, "Everywhere", "WORLD") for content in stored_keys}

    def generate_links(targets: list[int]) -> list[tuple]:
        sampled = (
            (source, rng.sample(targets, rng.randint(0, 3))) for source in linked_keys
        )
        return [
            (to_id(source), target) for source, targets in sampled for target in targets
        ]

    return {
        "stored_contents": [
            (to_id(n), f"tt{n}", choose(TYPES), choose(texts), choose([None, *texts]))
            + (choose([None, 90]), choose([None, 1.0, 7.0, 7.25]), choose(votes))
            for n in stored_keys
        ],
        "stored_genres": [
            (1, "Drama"),
            (2, "Comedy"),
            (5, "～"),
            (6, "🎬"),
            (7, "Unused"),
        ],
        "stored_content_genre": generate_links([1, 2, 5, 6, 99]),
        "stored_titles": [
            (title_id, name, None, region or None, None, None, False, to_id(content))
            for title_id, (content, name, region) in enumerate(sorted(title_keys))
        ],
        "stored_professions": [
            (1, "actor"),
            (2, "actress"),
            (3, "director"),
            (8, "writer"),
        ],
        "stored_persons": [
            (to_id(n), f"nm{n}", choose(texts[:6]), choose([None, 1950, 1951]), None)
            for n in stored_keys
        ],
        "stored_person_profession": generate_links([1, 3, 8, 99]),
        "stored_person_content": [
            (to_id(person), to_id(content), choose([1, 1, 2, 3, 3, 8, 99]), None)
            + (choose(characters), choose([True, False]))
            for person, content in sorted(credits)
        ],
    }
