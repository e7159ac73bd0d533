"""Generate an archive in which nearly every row is an edge case and ties are common.

All data is synthetic, and the malformed documents are intentional.
"""

import json
import random
from datetime import timedelta

from courtledger.defaults import FEATURED_TEAM_NAMES
from tests.feed import OPENING_DAY, timestamp_at_hour, item, make_landed_file, make_page

_LARGE_ID = 2**40
_TEAM_IDS = [1, 14, 17, 24, 2, 3, -5, _LARGE_ID, 99]
_GAME_IDS = [*range(1, 110), _LARGE_ID, -1]
_BAD_NUMBERS = [
    None,
    "",
    "TBD",
    "88 (OT)",
    "1.0",
    "1e1",
    "\t14",
    "14\n",
    "1 4",
    "١٤",
    "9" * 25,
]
_NAMES = [
    *(None, None, "", " ", "Berg", "Berg", "Berg", "berg", " Berg ", "Ås", "A\u030as"),
    *(
        "Ａ",
        "\U00020000",
        'a;b,"c"',
        "back\\slash\\",
        "x][y",
        "two\nlines",
        "cr\r\nlf",
        '"{',
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eight archive tables, keyed by table name."""
    draw = random.Random(seed)
    games = _generate_versions(draw, _GAME_IDS, _generate_game)
    lines = _generate_versions(
        draw,
        [*range(1, 700), *range(_LARGE_ID, _LARGE_ID + 9**7, 9**6), -3],
        _generate_line,
    )
    names = [*FEATURED_TEAM_NAMES]
    names += [names[0], names[1] + " ", None, "Berg"]
    teams = [
        {"id": team_id, "full_name": name} for team_id, name in zip(_TEAM_IDS, names)
    ]
    team_items = [
        *teams,
        *teams[:2],
        {"id": "3", "full_name": names[0]},
        {"full_name": names[0]},
    ]
    game_items = [_maybe_corrupt_game(draw, item(row)) for row in games]
    line_items = [_maybe_corrupt_line(draw, item(row)) for row in lines]
    return {
        "teams": teams,
        "games": games,
        "stat_lines": lines,
        "team_pages": [
            make_page(0, team_items, listing=9),
            *_generate_pages(draw, team_items, 10),
        ],
        "game_pages": _generate_pages(draw, game_items, 20),
        "stat_pages": _generate_pages(draw, line_items, 30),
        "game_files": _generate_files(draw, game_items),
        "stat_files": _generate_files(draw, line_items),
    }


def _generate_versions(draw, ids, generate_record):
    rows = []
    for record_id in ids:
        for hour in draw.sample(range(0, 4000, 37), draw.choice([1, 1, 1, 2, 2, 7])):
            fetched_at = timestamp_at_hour(hour) + timedelta(
                microseconds=draw.randrange(3_600_000_000)
            )
            version = generate_record(draw) | {
                "id": record_id,
                "fetched_at": fetched_at,
            }
            rows += [version] * draw.choice([1, 1, 2])
    draw.shuffle(rows)
    return rows


def _maybe_edge_case(draw, default, *edge_cases):
    return draw.choice(edge_cases) if draw.random() < 0.08 else default


def _random_number_text(draw, number):
    variants = [str(number)] * 6 + [f" {number}  ", f"{number:+05d}"]
    return _maybe_edge_case(draw, draw.choice(variants), *_BAD_NUMBERS)


def _generate_game(draw):
    row = {
        "season": _maybe_edge_case(draw, draw.choice([2022, 2023, 2023, 2024]), None),
        "game_date": _maybe_edge_case(
            draw, OPENING_DAY + timedelta(days=9 * draw.randrange(10)), None
        ),
    }
    for side in ("home", "visitor"):
        team = {
            "id": _random_number_text(draw, draw.choice(_TEAM_IDS)),
            "full_name": draw.choice(_NAMES),
        }
        row[f"{side}_team"] = _maybe_edge_case(draw, team, None)
        score = _maybe_edge_case(draw, draw.randrange(6), -1, 2**31 - 1, 2**31)
        row[f"{side}_team_score"] = _random_number_text(draw, score)
    return row


def _generate_line(draw):
    player = {
        "id": _maybe_edge_case(draw, draw.randrange(14), None, _LARGE_ID),
        "last_name": draw.choice(_NAMES),
        "first_name": draw.choice(_NAMES),
    }
    game_id = draw.choice(_GAME_IDS if draw.random() < 0.4 else _GAME_IDS[:12])
    row = {
        "game": _maybe_edge_case(
            draw, {"id": game_id}, None, {"id": None}, {"id": 777}
        ),
        "team": _maybe_edge_case(
            draw, {"id": draw.choice(_TEAM_IDS[:5])}, None, {"id": None}, {"id": 99}
        ),
        "player": _maybe_edge_case(draw, player, None),
    }
    did_not_play = draw.random() < 0.1
    for metric in ("pts", "reb", "ast", "blk"):
        value = _maybe_edge_case(
            draw, draw.choice([0, 0, 5, 10]), None, -1, 2**31 - 1, -(2**31)
        )
        row[metric] = None if did_not_play else value
    return row


def _maybe_corrupt_game(draw, payload):
    corruptions = [
        *(
            {"date": text}
            for text in ("2023-02-30", "2023-1-5", " 2023-11-05", "2023-11-05T10", 5)
        ),
        *({"id": value} for value in (None, "7", 7.0, 2**70)),
        {"season": "2023"},
        {"home_team": {"id": 14, "full_name": "Numeric"}, "home_team_score": 101},
        {"visitor_team": [14]},
        {"home_team": "14"},
    ]
    return payload | draw.choice(corruptions) if draw.random() < 0.2 else payload


def _maybe_corrupt_line(draw, payload):
    corruptions = [
        *(
            {"pts": value}
            for value in ("DNP", "7", 2.5, 2.0, True, "", 2**31, [1], {"reb": 9})
        ),
        {"id": None},
        {"game": 3},
        {"team": {"id": "1"}},
        {"player": [{"id": 1}]},
        {"extra": {"deep": {"deeper": 1}, "list": [], "key 7": False}, "-1": "2"},
    ]
    return payload | draw.choice(corruptions) if draw.random() < 0.2 else payload


def _generate_chunks(draw, items):
    invalid_items = [None, 5, "text", '{"id": 1}', [{"id": 1}], {}]
    chunk_size = max(len(items) // 40, 1)
    for start in range(0, len(items), chunk_size):
        chunk = items[start : start + chunk_size]
        if draw.random() < 0.3:
            chunk.insert(draw.randrange(len(chunk) + 1), draw.choice(invalid_items))
        yield chunk


def _dump_json(draw, value):
    return json.dumps(
        value, ensure_ascii=draw.random() < 0.5, indent=draw.choice([None, None, 1])
    )


def _malformed_bodies(body):
    return [
        *(
            None,
            "",
            " \t\r\n",
            "Slow down.",
            '{"error": "timed out"}',
            "null",
            "7",
            '"text"',
        ),
        *(
            '{"data": null}',
            '{"data": {"id": 1}}',
            '{"data": "[]"}',
            '{"data": []}',
            "[]",
            "[1]",
        ),
        *(
            body[:-9],
            body + " x",
            body + body,
            body + ",1",
            body + "]",
            body.replace('"', "'"),
        ),
        *(
            body.replace("[", "[,", 1),
            body.replace("}]", "},]"),
            body.replace("1", "NaN", 1),
        ),
    ]


def _generate_pages(draw, items, first_listing_id):
    bodies = [
        _dump_json(
            draw,
            {
                "data": chunk,
                "meta": {"next_cursor": _maybe_edge_case(draw, cursor, None, "2", 2.5)},
            },
        )
        for chunk in _generate_chunks(draw, items)
        for cursor in [draw.randrange(5)]
    ]
    bodies += [
        *bodies[:3],
        *_malformed_bodies('{"data": [{"id": 1}]}'),
        '[{"data": [{"id": 1}]}]',
    ]
    return [
        make_page(
            page_id,
            listing=first_listing_id + draw.randrange(6),
            cursor=draw.randrange(5),
            hour=draw.randrange(4) * 11.9,
            body=body,
        )
        for page_id, body in enumerate(bodies, 1)
    ]


def _generate_files(draw, items):
    bodies = [_dump_json(draw, chunk) for chunk in _generate_chunks(draw, items)]
    bodies += [
        *_malformed_bodies('[{"id": 1}, {"id": 2}]'),
        '{"id": 1}',
        '[{"id": 1}]\n[{"id": 2}]',
    ]
    return [make_landed_file(run_id, body) for run_id, body in enumerate(bodies)]
