"""A small dataset of edge-case rows. All of it, including the corrupted text, is synthetic test data."""

import json
import random

from tests.helpers import timestamp_at

NAN, INF = float("nan"), float("inf")
LOCATIONS = [
    "20",
    "020",
    "",
    " 20",
    "a",
    "A",
    'Hall Ø/2, "east"',
    "back\\slash",
    "two\nlines",
    "😀",
    "～",
]
NAMES = ["Go", "go", "Go ", "", "é", "é", "😀", "～", "NA", "C#"]
HEADER = (
    "YearsCode,YearsCodePro,Country,EdLevel,LanguageHaveWorkedWith,DatabaseHaveWorkedWith,"
    "LanguageWantToWorkWith,DatabaseWantToWorkWith"
)
YEARS = [
    "3",
    "3.7",
    " 5 ",
    "+5",
    "5.",
    ".5",
    "1e1",
    "-2",
    "2147483647",
    "2147483648",
    "Less than 1 year",
    "NA",
    "",
]
TIMES = [
    "2025-01-01T00:12:59.9999999",
    "2025-01-01 00:15:00",
    "2024-12-29T23:59:00.5",
    "2025-02-30T00:00:00",
    "2025-01-01T24:00:00",
    "2025-01-01T00:00:60",
    "2025-01-01T00:12:00Z",
    "2025-01-01T00:12:00\n",
    " 2025-01-01T00:12:00",
    "2025-01-01",
    "0000-01-01T00:00:00",
    'say "x",\r\nthen y',
    "",
    None,
]


def sensor_readings():
    rng = random.Random(1)
    rows = [
        # Skewed key: a stuck sensor with over a third of all rows, some with duplicate timestamps.
        *[
            (timestamp_at(seconds=rng.randrange(0, 30_000, 20)), "stuck", "20", "10")
            for _ in range(300)
        ],
        *[(timestamp_at(30), "stuck", "20", "10")] * 20,
        # Just before, exactly at, and just after the one-hour boundary.
        *[
            (ts, "edge", "020", "2000")
            for ts in (
                timestamp_at(),
                timestamp_at(60, 0, -1),
                timestamp_at(60),
                timestamp_at(119),
                timestamp_at(120, 0, 1),
            )
        ],
        # An out-of-range reading between two valid ones, all with the same timestamp.
        *[
            (timestamp_at(5), "tie", "a", value)
            for value in ("2000", "20000.001", "1500")
        ],
        *[
            (timestamp_at(minute), "fails", "A", value)
            for minute, value in enumerate(["10", "0", "0", "10", "11", "NaN"])
        ],
    ]
    numeric_values = [
        "1",
        "20000",
        "0.999",
        "-1",
        " 470 ",
        "4.7e+02",
        "470.",
        ".5e3",
        "+470",
        "-nan",
        "INF",
        "-Infinity",
        "1e999",
    ]
    malformed_values = [
        "470f",
        "0x1p3",
        "\t470",
        "470\n",
        "4_70",
        "12,5",
        "",
        " ",
        "e3",
        ".",
        "٤٧٠",
        None,
    ]
    rows += [
        (timestamp_at(index), f"v{index}", rng.choice(LOCATIONS), value)
        for index, value in enumerate(numeric_values + malformed_values)
    ]
    sensor_ids = ["ok", "OK", "off", "unset", "", None]
    rows += [
        (
            timestamp_at(rng.randrange(300)),
            rng.choice(sensor_ids),
            rng.choice([*LOCATIONS[:3], None]),
            rng.choice(["9", "9.0", None]),
        )
        for _ in range(200)
    ]
    return [(index, *row) for index, row in enumerate(rows)]


def queue_messages():
    rng = random.Random(2)

    def random_body(minute):
        fields = {
            "sensor_id": rng.choice(["s1", 7, "", None, 1.5, True]),
            "location_id": rng.choice([*LOCATIONS, *["20"] * 9, 20, 20.0, None, ["a"]]),
            "temperature": rng.choice(
                [rng.uniform(0, 400), rng.uniform(0, 400), "12.5", None]
            ),
            "status": rng.choice(
                ["TEMPERATURE_CRITICAL", "temperature_critical", "OK", 3]
            ),
            "timestamp": rng.choice(
                [timestamp_at(minute - rng.choice([0, 0, 1, 60, 61])).isoformat()[:19]]
                * 30
                + TIMES
            ),
        }
        return json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.95}
        )

    rows = [
        (
            rng.randrange(250),
            timestamp_at(minute, rng.choice([5, -60, -61, -3600, -3601])),
            timestamp_at(minute),
            random_body(minute),
        )
        for minute in range(300)
    ]
    valid_body = '{"sensor_id": "s", "location_id": "a", "temperature": 0.125, "timestamp": "2025-01-01T00:00:00"}'
    malformed_bodies = [
        valid_body[:-1],
        valid_body + " x",
        valid_body + valid_body,
        f"[{valid_body}]",
        f"{valid_body}]",
        f"{valid_body},{valid_body}",
        valid_body.replace('"', "'"),
    ]
    edge_case_bodies = [
        "",
        "null",
        "17",
        "{}",
        f" {valid_body}\n",
        valid_body.upper(),
        valid_body.replace("0.125", "3"),
        valid_body.replace("0.125", "1e2"),
    ]
    # Clock skew: a timestamp two days ahead must not cause other messages to be treated as late.
    edge_case_bodies.append(valid_body.replace("01-01T", "01-03T"))
    rows += [
        (1000 + index, timestamp_at(), timestamp_at(1, index), body)
        for index, body in enumerate(malformed_bodies + edge_case_bodies)
    ]
    return rows + [rows[3]] * 150


def measurements():
    rng = random.Random(3)
    temperatures = [20.0, 100.0, 250.0, -0.5, NAN, None]
    rows = [
        (
            rng.choice(["s1", "s2", "", None]),
            rng.choice([*LOCATIONS, None]),
            rng.choice(temperatures),
            rng.choice(TIMES),
        )
        for _ in range(250)
    ]
    rows += [
        (
            "s1",
            "20",
            rng.uniform(0, 300),
            timestamp_at(seconds=rng.randrange(9000)).isoformat()[:19],
        )
        for _ in range(150)
    ]
    rounding_cases = [2.675, 0.125, 0.375, -2.675, 1.005, 1e300, INF, NAN]
    return rows + [
        ("s1", "ties", value, timestamp_at(2 * index).isoformat()[:19])
        for index, value in enumerate(rounding_cases)
    ]


def _random_survey_answers(rng):
    def random_items():
        return ";".join(
            rng.choices(NAMES, k=rng.choice([1, 2, 2, 3, 3, 4, 9, 9, 9, 9, 9, 10]))
        )

    years = [rng.choice(YEARS + ["7"] * 20) for _ in range(2)]
    education = rng.choice(
        [
            'Diploma, "dual" \\ track',
            "School",
            "School",
            "Something else",
            "Something else ",
        ]
    )
    return [
        *years,
        rng.choice(NAMES),
        education,
        random_items(),
        random_items(),
        random_items(),
        random_items(),
    ]


def survey_responses():
    rng = random.Random(4)
    rows = [
        (
            index,
            2023 + index % 2,
            *_random_survey_answers(rng),
            *rng.choices([*NAMES, None, " ", "a;;a;b"], k=8),
        )
        for index in range(150)
    ]
    return [*rows, (150, 2025)]


def survey_files():
    rng = random.Random(5)

    def random_csv_lines(count, reverse=False):
        for _ in range(count):
            cells = [
                (
                    json.dumps(cell, ensure_ascii=False)
                    if "," in cell or rng.random() < 0.3
                    else cell
                )
                for cell in _random_survey_answers(rng)
            ]
            yield ",".join(reversed(cells) if reverse else cells)

    valid_line = "1,1,X,School,a,b,c,d"
    return [
        (
            "raw/2021/plain.csv",
            "\n".join(
                [
                    HEADER,
                    *random_csv_lines(60),
                    "",
                    valid_line,
                    valid_line,
                    HEADER,
                    f"{valid_line},",
                    "1,2",
                    "",
                ]
            ),
        ),
        (
            "raw/2021/_odd: [1] 100%+é.csv",
            "\r\n".join(
                [
                    ",".join(HEADER.split(",")[::-1]),
                    "",
                    *random_csv_lines(30, reverse=True),
                ]
            ),
        ),
        (
            "raw/2021/numbers.csv",
            "Pay,Size,Long,AISelect,country\n1,2,1234567890123456789,x,y\n-3,NA,1,,y\n",
        ),
        ("raw/2022/numbers.csv", 'Size,"Pay",Remarks\n"",1.5,"a, \\"b\\" \\\\"\n'),
        ("raw/2023/empty.csv", ""),
        ("raw/2024/header.csv", "ResponseId,Pay"),
        ("raw/2024/short.csv", HEADER.replace("Country", "Land") + f"\n{valid_line}\n"),
    ]


def survey_processed():
    rng = random.Random(6)

    def random_items(*extra):
        return (
            None
            if rng.random() < 0.03
            else rng.choices([*NAMES, *["Go"] * 6, None, *extra], k=rng.randrange(5))
        )

    def random_years():
        return rng.choice([*range(-1, 12), None, 2**31 - 1])

    rows = [
        (
            index,
            random_years(),
            random_years(),
            rng.choice([*NAMES[:5], None]),
            rng.choice(["School", ""]),
            random_items(),
            random_items(),
            random_items("Wanted"),
            random_items(),
        )
        for index in range(120)
    ]
    rows += [
        (-(2**63), 1, 1, "Go", "School", [], [], [], []),
        (121, None, 1, "Lost", "School", ["Lost"], [], [], ["Lost"]),
    ]
    return (
        rows
        + rows[:10]
        + [(122, 2, 1, "Go", "School", ["Go", "Go", None], ["é"], ["C#"], [])] * 60
    )


def model_vocab():
    def pad_weights(*leading):
        return [*leading, *[1 / 128] * (32 - len(leading))]

    return [
        ("[START_REF]", True, pad_weights(), ["missing", "loop", "cat", "dog", " "]),
        ("[END_REF]", True, pad_weights(), []),
        ("loop", False, pad_weights(0.25, 0.25, 0.25, 0.25), ["loop"]),
        ("cat", False, pad_weights(0.75), ["\n"]),
        ("dog", False, pad_weights(1 / 128, 0.75), ["k", "twin"]),
        ("k", False, pad_weights(0.5, 0.5), ["missing"]),
        ("twin", False, pad_weights(0.5, 0.5), []),
        ("b2", False, pad_weights(1 / 128, 1 / 128, 2.0), []),
        ("\n", False, pad_weights(), ["dog"]),
        (" ", False, pad_weights(1 / 128, 1 / 128, 0.75), ["[END_REF]"]),
    ]


def embed_requests():
    inputs = [
        ["Cat, DOG!", "", "unknown"],
        "cat_dog",
        [],
        None,
        5,
        {"a": "cat"},
        [None, 1, ["cat"], "b2", "b2"],
        '["cat"]',
    ]
    inputs += [["K caté"], ["cat " * 3000 + "dog"], ["cat", "dog", "b2"] * 40]
    bodies = [json.dumps({"inputs": value, "extra": 1}) for value in inputs]
    bodies += [
        "",
        "{}",
        '{"Inputs": ["cat"]}',
        '{"inputs": ["cat"',
        '["cat"]',
        '{"inputs": "cat"} x',
    ]
    return [
        (index * 7, f"inputs/{index % 3}.jsonl", body)
        for index, body in enumerate(bodies)
    ]


def prompt_requests():
    texts = [
        None,
        "",
        "cat",
        "Cat",
        "dog\tdog\r\ncat",
        "cat dog",
        "b2",
        "[START_REF] k",
        "x " * 5000 + "dog",
        "K",
        "cat",
    ]
    rows = [(index, timestamp_at(index), text) for index, text in enumerate(texts)]
    return rows + [rows[2]] * 10


def conversations():
    # These chat turns are synthetic test data.
    texts = [None, "", "  \t", "  a\tb\r\n c  d \n　", "​ x\x85"]
    return [
        (1, turn, role, text)
        for turn, text in enumerate(texts)
        for role in ("assistant", "Assistant", None)
    ]


def make_tables():
    factories = (
        sensor_readings,
        queue_messages,
        measurements,
        survey_responses,
        survey_files,
        survey_processed,
    )
    factories += (model_vocab, embed_requests, prompt_requests, conversations)
    return {
        **{factory.__name__: factory() for factory in factories},
        "sensor_registry": [
            ("ok", True),
            ("off", False),
            ("unset", None),
            ("silent", True),
            ("fails", True),
        ],
        "embeddings": [
            (1, [1.0, NAN], 0),
            (2, [3.0, None, 0.5], 0),
            (3, None, 0),
            (4, [1.0], None),
            (5, [], 1),
        ],
    }
