"""A small edge-case dataset with ties, duplicates, malformed cells, adversarial text and hot keys.

All of the data, including the corrupted cells, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import make_category_json, day, make_listing, record, write_dataset
from trendstar.schemas import COUNT_COLUMNS, SNAPSHOT_COLUMNS

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = (
    "",
    "None",
    "NA",
    "null",
    "\\N",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\ninside",
    "ends in cr\r",
    "\ttab",
    "#hash",
    "café",
    "cafe\u0301",
    "Café",
    "long " * 60 + "end",
    "\uff5e wide",
    "\U0001f600 emoji",
)
CHANNELS = (
    "Hot",
    "Hot",
    "Hot",
    "Hot",
    "hot",
    "Hot ",
    " lead",
    "",
    "None",
    "\U0001f600",
    "\uff5e",
)
REGIONS = ("US", "US", "US", "GB", "DE", "JP")
COUNT_VALUES = (-1, 0, 5, 5, 700, 1000, 100_000, 2_000_000, 2**31, 2**40)
MALFORMED_CELLS = (
    None,
    "",
    " ",
    "unknown",
    "1,204",
    "1.5e6",
    "9" * 21,
    "24.31.04",
    " 07 ",
    "\t5",
)
TAGS = ("a", "A", '"b"', ' "c" ', "d", "e", "f", "g h", "É", '""', "[none]")
DESCRIPTIONS = (
    None,
    "See HTTP://WWW.One.example./x and\nhttps://www.www.two.example, https://one.example",
    'https://... "quoted" http://three-3.example:80',
)
CATEGORY_DOCUMENTS = {
    "US": make_category_json(
        ("1", "Music"), ("02", "News"), ("2", "Talk"), ("x", "Bad"), ("9", "Idle")
    ),
    "GB": make_category_json(("1", "Film"), ("2", "News"), ("2", "News"), ("3", None)),
    "DE": make_category_json((" 1 ", "Music"), ("3", "")),
    "JP": make_category_json(("1", "Music")),
    "": make_category_json(("1", "Music")),
    "AU": '{"items": null}',
    "BR": '{"items": []}',
    "ZA": '{"items": [{"id": "1", "snip',
}


def write_edge_case_dataset(data_dir: Path) -> str:
    rng = random.Random(7)
    cleaned_rows = _with_duplicates_and_skew(
        rng, [_random_listing(rng) for _ in range(260)]
    )
    # An isolated region and channel that have no overlap with any other.
    cleaned_rows.append(
        make_listing(video_id="alone", channel_title="Alone", region="NZ")
    )
    # Region values that cannot be used as partition directory names without escaping.
    cleaned_rows += [
        make_listing(region=region)
        for region in ("", "_", "__HIVE_DEFAULT_PARTITION__")
    ]
    return write_dataset(
        data_dir,
        cleaned_videos=cleaned_rows,
        raw_snapshots=_with_duplicates_and_skew(rng, [_record(rng) for _ in range(260)])
        + [record(region="", source_file="/a.csv", views="7")],
        category_files=[
            (region, f"{region}/{region}_category_id.json", body)
            for region, body in CATEGORY_DOCUMENTS.items()
        ],
        **_random_warehouse_tables(rng, cleaned_rows),
    )


def _with_duplicates_and_skew(rng: random.Random, rows: list) -> list:
    """Duplicate a sample of rows, repeat the first to make up about a third, and shuffle."""
    skewed_rows = rows + rng.sample(rows, 20) + rows[:1] * (len(rows) // 2)
    rng.shuffle(skewed_rows)
    return skewed_rows


def _choose_with_noise(rng: random.Random, choices: tuple, video_index: int) -> object:
    """Return the choice determined by the video index, or occasionally a random one."""
    return (
        rng.choice(choices)
        if rng.random() < 0.06
        else choices[video_index % len(choices)]
    )


def _random_listing(rng: random.Random) -> dict:
    video_index = rng.randrange(30)
    return make_listing(
        video_id=f"{'vV'[video_index % 2]}{video_index // 2}",
        title=_choose_with_noise(rng, EDGE_CASE_TEXTS, video_index),
        channel_title=_choose_with_noise(rng, CHANNELS, video_index),
        category_title=_choose_with_noise(
            rng, ("Music", "music", "News", ""), video_index
        ),
        publish_time=_choose_with_noise(rng, (day(-2), day(1), day(6)), video_index),
        trending_date=day(rng.choice((3, 4, 5, 6, 8, 9, 13, 31, 32, 36))),
        region=rng.choice(REGIONS),
        **{column: rng.choice(COUNT_VALUES) for column in COUNT_COLUMNS},
    )


def _record(rng: random.Random) -> dict:
    row = _random_listing(rng)
    region = rng.choice((row["region"],) * 15 + ("AU", "BR", "ZA", "NZ"))
    time_suffix = rng.choice(("T23:59:59.999Z", "T00:30:00+02:00", "T12:00:00", ""))
    raw_record = record(
        video_id=row["video_id"],
        trending_date=f"{row['trending_date']:%y.%d.%m}",
        title=rng.choice(("{}", "{}", "  {} ")).format(row["title"]),
        channel_title=row["channel_title"],
        category_id=rng.choice(("1", "1", "1", "+1", "2", "03", "4")),
        publish_time=f"{row['publish_time']}{time_suffix}",
        tags="|".join(rng.choices(TAGS, k=rng.randrange(4))),
        description=rng.choice(DESCRIPTIONS),
        region=region,
        source_file=f"{region}/{rng.choice('abc')}.csv",
        delivered_at=datetime(2024, 1, 5, 23) + timedelta(days=rng.choice((0, 1, 30))),
        **{column: str(row[column]) for column in COUNT_COLUMNS},
    )
    for name in SNAPSHOT_COLUMNS:
        if rng.random() < 0.03:
            raw_record[name] = rng.choice(MALFORMED_CELLS)
    return raw_record


def _random_warehouse_tables(
    rng: random.Random, cleaned_rows: list[dict]
) -> dict[str, list[tuple]]:
    """Build warehouse tables with null or duplicate names and sparse, 64-bit or orphaned keys."""
    natural_keys = [(row["video_id"], row["title"]) for row in cleaned_rows[:30]]
    natural_keys += [("v1", None), (None, "Title"), ("gone", "Title")]
    videos = [(2 * i + 1, *natural_key) for i, natural_key in enumerate(natural_keys)]
    dates = [
        (f"{d:%Y%m%d}", d, d.year, d.month, d.day) for d in (day(-40), day(-2), day(1))
    ]
    fact_keys = {
        (
            rng.choice([key for key, *_ in videos[1:]] + [2**33]),
            rng.randint(1, 5),
            rng.choice((1, 1, 2, 3, 4, 2**32)),
            rng.choice(("20231229", "20240101", "20240101", "20200101", "")),
            rng.randint(1, 4),
        )
        for _ in range(300)
    }
    facts = [
        (
            *key,
            *rng.choices(COUNT_VALUES, k=4),
            day(rng.randint(-3, 4)),
            day(rng.randint(4, 40)),
        )
        for key in sorted(fact_keys)
    ]
    return {
        "dw_video_dim": videos,
        "dw_channel_dim": [
            (1, "Hot"),
            (2, "Hot"),
            (3, None),
            (4, "hot"),
            (9, "Unused"),
        ],
        "dw_category_dim": [(1, "Music"), (2, "News"), (3, "Music"), (4, None)],
        "dw_region_dim": [(1, "US"), (2, "GB"), (3, None), (7, "US")],
        "dw_date_dim": dates,
        "dw_video_fact": _with_duplicates_and_skew(rng, facts),
    }
