"""Small input tables full of nulls, ties, repeats, odd text and hot keys. All content is made up for the tests."""

import json
from random import Random

from malthouse.schema import STAGE_TIMINGS, TEXT_FIELDS, Event
from tests.support import at

RUN_IDS = [
    "20260307T235959Z",
    "20260308T023000Z",
    "20260308T070001Z",
    "20260309T000000Z",
    "20260311T030000Z",
]
BLANKS = [None, "", "  ", "\t", "\xa0"]
COUNTRIES = [
    *BLANKS,
    "unknown",
    "Todos",
    "Avalon",
    " avalon ",
    "Avalon\t",
    "São  Tomé",
    " Ys",
    "ЯР",
    "007",
]
STATES = [
    *BLANKS,
    "07",
    "7",
    "a/b: c",
    "it's 100%",
    "x=[y]*?{z}",
    "North\nEnd",
    "long " * 70,
    "x",
    "y",
]
CITIES = [*BLANKS, "x", "y", "x||y", "Rio", "RIO ", "\U0001f37a", "～", "a\vb"]
TYPES = [None, "", " ", "unknown", "Micro", "micro ", "nano", "large\t"]
NAMES = [
    *BLANKS,
    "a",
    "b",
    "ab",
    "Red Fox",
    "red fox ",
    "Red Box",
    "Réd Foxes",
    "Red Fo\U0001f37a",
    "Old Mill Brewing",
]
LATITUDES = [
    None,
    "",
    "N/A",
    "0",
    "-0.0",
    "90",
    "90.00000000000000000001",
    "100.5",
    "1e1",
    "10,5",
    " 10.0",
    "10.1\n",
]
LONGITUDES = [
    None,
    " ",
    "0.000",
    "180",
    "-180.0",
    "181",
    "-0.30",
    "-0.3000000000000000000001",
    "+1",
    "20.",
]
PHONES = [
    None,
    "",
    "n/a",
    "0000000000",
    "12345",
    *(f"(999) 555-01{n:02}" for n in range(40)),
]
BROKEN_JSON = [
    None,
    "",
    "<html>",
    '[{"id": "cut',
    '{"id" "a"}',
    "12",
    "null",
    '"[]"',
    "[1]",
    '[{"id": "a"}, null]',
]
TRAILED_JSON = [
    '[{"id": "a"}] x',
    '[{"id": "a"}][]',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"}, {"id": "b"}',
    "{'id': 'a'}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate shuffled rows for every input table."""
    rng = Random(seed)
    tables = {
        "bronze_records": _bronze_records(rng),
        "bronze_lines": _bronze_lines(rng),
        "api_responses": _api_responses(rng),
        "gold_archive": _gold_archive(rng),
        "dashboard_requests": _with_duplicates(rng, _dashboard_requests(rng)),
        "run_reports": _with_duplicates(rng, _run_reports(rng)),
        "log_events": _with_duplicates(rng, _log_events(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _random_listing(rng: Random, place_id: str | int | None) -> dict:
    choice = rng.choice
    clustered = (
        f"{rng.uniform(-0.25, 0.25):.4f}",
        f"{choice([-179.99, 179.9, -0.1]) + rng.uniform(0, 0.1):.4f}",
    )
    latitude, longitude = choice(
        [clustered, clustered, ("5.5", "6.5"), (choice(LATITUDES), choice(LONGITUDES))]
    )
    country, state, city = choice(
        [("Avalon", "x", "Rio"), (choice(COUNTRIES), choice(STATES), choice(CITIES))]
    )
    return dict.fromkeys(TEXT_FIELDS) | {
        "id": place_id,
        "name": choice(NAMES),
        "brewery_type": choice(TYPES),
        "country": country,
        "state": state,
        "state_province": choice([state, choice(STATES)]),
        "city": city,
        "latitude": latitude,
        "longitude": longitude,
        "phone": choice([None, choice(PHONES)]),
        "website_url": choice(
            [
                None,
                " ",
                f"http://{rng.randrange(60)}.example",
                f" HTTP://{rng.randrange(60)}.EXAMPLE",
            ]
        ),
        "is_closed": choice([None, True, False]),
    }


def _bronze_records(rng: Random) -> list[dict]:
    baseline = {f"p{i}": _random_listing(rng, f"p{i}") for i in range(150)}
    rows = []
    for run_index, run_id in enumerate(RUN_IDS):
        edge_case_ids = [[None, "", " "], ["\t", "P1", "p1 "], [None] * 3, [], []][
            run_index
        ]
        ids = (
            edge_case_ids
            if run_index == 2
            else [*edge_case_ids, *rng.choices(list(baseline), k=130), *["p7"] * 60]
        )
        for place_id in ids:
            listing = (
                baseline[place_id]
                if place_id in baseline and rng.random() < 0.6
                else _random_listing(rng, place_id)
            )
            rows.append(
                listing
                | {
                    "run_id": run_id,
                    "landed_at": at(100 * run_index + rng.choice([0, 50, 100, 250])),
                }
            )
    for i, name in enumerate(NAMES):
        rows.append(rows[-1] | {"id": f"m{i}", "name": name, "city": "Each Name Once"})
    blank_locations = [
        {"country": country, "state": state, "city": " "}
        for country in BLANKS
        for state in BLANKS
    ]
    for i, location in enumerate(blank_locations):
        rows.append(
            rows[-1]
            | location
            | {"id": f"n{i % 20}", "state_province": rng.choice([None, "x"])}
        )
    return [
        row | {"ingest_seq": seq}
        for row, seq in zip(rows, rng.sample(range(-5000, 5000), len(rows)))
    ]


def _json_record(rng: Random, edge_case_ids: list) -> dict:
    record = _random_listing(
        rng,
        rng.choice([f"p{rng.randrange(30)}", rng.randrange(5), "3", *edge_case_ids]),
    )
    type_mismatches = [
        {"city": 12.5},
        {"name": True},
        {"is_closed": "true"},
        {"state": []},
    ]
    record |= rng.choice([{"ID": "x"}, {"hours": {"id": None}}, *type_mismatches])
    present_fields = {
        name: value for name, value in record.items() if value != "absent"
    }
    return {
        name: value
        for name, value in present_fields.items()
        if name == "id" or rng.random() < 0.9
    }


def _bronze_lines(rng: Random) -> list[dict]:
    def make_lines(edge_case_ids: list) -> list[str]:
        objects = [
            json.dumps(
                _json_record(rng, edge_case_ids), ensure_ascii=rng.random() < 0.5
            )
            for _ in range(40)
        ]
        return [*objects[4:], f" [{', '.join(objects[:4])}] ", "[]", "", "  "]

    malformed = [*filter(None, BROKEN_JSON), *TRAILED_JSON, "\t"]
    runs = [
        make_lines([]),
        make_lines(["\t", "\u3000"]),
        make_lines(["absent", None, "", " "]),
        make_lines([]) + malformed,
        ["", "[]"],
    ]
    rows = [
        {"run_id": run_id, "line": line}
        for run_id, run in zip(RUN_IDS, runs)
        for line in run
    ]
    return [
        row | {"line_seq": seq}
        for row, seq in zip(rows, rng.sample(range(5000), len(rows)))
    ]


def _api_responses(rng: Random) -> list[dict]:
    def make_page(*edge_case_ids: str | None) -> str:
        records = [
            _json_record(rng, list(edge_case_ids) * 3)
            for _ in range(rng.randint(1 + 5 * bool(edge_case_ids), 8))
        ]
        return json.dumps(records, ensure_ascii=False, indent=rng.choice([None, 1]))

    # Page bodies per run and feed, starting at page 0. None: the first three attempts fail. False: never requested.
    runs = [
        [
            [make_page(), *(make_page() for _ in range(12)), "[]", None, make_page()],
            [False, make_page(), " [ ] "],
            [None, "[]"],
        ],
        [[False, make_page(), None, "[]"], [False, make_page(), "[]"]],
        [[False, make_page(), False, make_page(), "[]"]],
        [[False, make_page(), make_page()]],
        [[False, False, "[]"], [False, make_page(), "[]"]],
        [[False, "[]", make_page()]],
        [[False, make_page("absent"), make_page("", "\xa0\t"), "[]"]],
        [[False, make_page(None), "[]"]],
        [[False, make_page(), "[]", make_page("absent")]],
    ]
    failures = [(None, None), (None, "[]"), (429, "[]"), (400, make_page())]
    failures += [(200, body) for body in BROKEN_JSON + TRAILED_JSON]
    rows = []
    for run_number, feeds in enumerate(runs, 1):
        run_id = f"2026030{run_number}T000000Z"
        for feed_id, pages in enumerate(feeds):
            for page, body in enumerate(pages):
                responses = rng.choices(
                    failures, k=3 if body is None else rng.randrange(3)
                )
                responses += [
                    (rng.choice([200, 304]), body or make_page()),
                    (200, make_page()),
                ]
                for attempt, (status, text) in enumerate(
                    [] if body is False else responses, 1
                ):
                    request = {
                        "feed_id": feed_id,
                        "run_id": run_id,
                        "page": page,
                        "attempt": attempt,
                    }
                    timing = {
                        "requested_at": at(len(rows)),
                        "elapsed_ms": rng.randrange(30),
                    }
                    rows.append(
                        request | timing | {"http_status": status, "body": text}
                    )
    return rows


def _gold_archive(rng: Random) -> list[dict]:
    states = [*STATES, *(f"s{i}" for i in range(12))]
    value_pools = [[COUNTRIES, states, CITIES, TYPES], [[None, "", "x"]] * 4]
    group_keys = dict.fromkeys(
        (rng.choice(RUN_IDS), *map(rng.choice, rng.choice(value_pools)))
        for _ in range(900)
    )
    columns = ("run_id", "country", "state", "city", "brewery_type", "brewery_count")
    return [
        dict(zip(columns, (*key, rng.choice([0, 1, 1, 2, 1200])))) for key in group_keys
    ]


def _dashboard_requests(rng: Random) -> list[dict]:
    time_offsets = [
        -90_000,
        -1.5,
        -1,
        8999.999999,
        9000,
        25_200.5,
        25_201,
        86_400,
        200_000,
        9e6,
    ]
    countries = [*COUNTRIES, "todos"]
    return [
        {
            "request_id": request_id,
            "requested_at": at(rng.choice(time_offsets)),
            "country": rng.choice(countries),
        }
        for request_id in range(200)
    ]


def _site_and_run(rng: Random) -> dict:
    hot_run = (1, RUN_IDS[1])
    hot_site = (1, rng.choice(RUN_IDS))
    site_id, run_id = rng.choice(
        [hot_run, hot_site, (rng.randrange(2, 30), rng.choice(RUN_IDS))]
    )
    return {"site_id": site_id, "run_id": run_id}


def _run_reports(rng: Random) -> list[dict]:
    choice = rng.choice
    warnings = [None, "", "3 records lack x.", "12 records lack x."]
    warnings += ["7 ", "7", " 7 y", "1234567890123456 z", "2 a\n3 b"]
    messages = [
        None,
        "",
        "page 12 of 3\nat 4",
        "page 7 of 100",
        "\nlate",
        "٣ tries\r\n",
    ]

    def make_report(report_id: int) -> dict:
        row_counts = {
            layer: choice([None, {}, *[{"row_count": rng.randrange(900)}] * 4])
            for layer in ("silver", "gold")
        }
        quality = row_counts | {
            "warnings": choice([None, rng.choices(warnings, k=rng.randrange(4))])
        }
        durations = [
            None,
            float("nan"),
            float("inf"),
            0.0,
            2.5,
            rng.random(),
            -rng.random(),
        ]
        return _site_and_run(rng) | {
            "report_id": report_id,
            "status": choice(["SUCCESS", "SUCCESS", "FAILED", "FAILED", "success"]),
            "started_at": at(choice([-0.25, 0, 9000.9, 25_201, 90_000])),
            "finished_at": at(rng.randrange(60) * 1000.5),
            "duration_seconds": choice([float("nan"), *[rng.uniform(1, 90)] * 9]),
            "stage_timings_seconds": {
                stage: choice(durations) for stage in STAGE_TIMINGS
            },
            "artifacts": {},
            "raw_record_count": choice([None, 0, 79, 80, 100, 100, 100, 100, 100]),
            "quality": choice([None, quality, quality, quality]),
            "error": choice(
                [
                    None,
                    {
                        "type": choice([None, "", "Timeout"]),
                        "message": choice(messages),
                    },
                ]
            ),
        }

    return [make_report(report_id) for report_id in range(300)]


def _log_events(rng: Random) -> list[dict]:
    event_names = [
        Event.STARTED,
        Event.STARTED,
        Event.FETCHED,
        Event.CHECKED,
        Event.FINISHED,
        Event.FAILED,
    ]
    event_names += ["Pipeline_Started"]
    counts = ["7", "-2", '"7"', "7.0", "null", "[7]", "7} {"]
    details = [
        None,
        "{}",
        '{"record_count": 7',
        '[{"record_count": 7}]',
        *(f'{{"record_count": {n}}}' for n in counts),
    ]

    def make_event(event_id: int) -> dict:
        time_offset = 300 * rng.randrange(rng.choice([6, 400])) + rng.choice(
            [0, 0, 0.000001, 77]
        )
        timestamps = {
            "logged_at": at(time_offset),
            "received_at": at(time_offset + rng.uniform(-5, 200_000)),
        }
        payload = {
            "event_id": event_id,
            "event": rng.choice(event_names),
            "details": rng.choice(details),
        }
        return _site_and_run(rng) | timestamps | payload

    return [make_event(event_id) for event_id in range(900)]
