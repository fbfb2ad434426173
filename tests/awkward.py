"""Small input tables of edge-case rows. All posts and corrupted bytes are synthetic test data."""

import json

from tests.support import (
    BASE_TIME,
    format_created_at,
    document,
    message,
    minutes_after_base,
    post,
    make_staged_rows,
)

MINUTES_PER_DAY = 24 * 60

TEXTS = [
    "",
    " ",
    None,
    "雲石茶",
    "good good GOOD #Malaysia",
    "bad day :( in malaysian rain",
    "tidak suka baik, gila haha msia!",
    "it`s rock'n'roll 'stop' I'VE we've 3rd b4 100 a_b _7up '9",
    "well-known\tglued\nwords\r\x0b\x0c",
    "g\N{LATIN SMALL LETTER E WITH ACUTE}ood \N{KELVIN SIGN} :\N{SNOWMAN}) xMsia_",
    ":D viva 83 >:( :'$ ^_^ :\r) :\n) D':X",
    "http://a.b https://c.d HTTP://e a@b.c ##tag @ #",
    'quote " backslash \\ braces {} \\n literal \x01 msia',
    "the the the end. The.end RM12.90 don't",
    "meh awful love can't stand",
    "love " * 4_000 + "_" * 9_000 + "awful",
]


def _make_place(coordinates, country_code="MY", full_name="Somewhere"):
    bounding_box = {"type": "Polygon", "coordinates": coordinates}
    return {
        "country_code": country_code,
        "full_name": full_name,
        "bounding_box": bounding_box,
    }


_CHAIN = ["g", "b", "f", "a", "e", "c", "d"]

POSTS = [
    *(
        post(2**62 + n, text, minutes_after_base(40 * n), tags=["KL"])
        for n, text in enumerate(TEXTS)
    ),
    # Duplicate IDs, redelivered with different text, a different date, or no other fields.
    post(1, "good", retweet_count=1, tags=["a", "b"]),
    post(1, "bad", minutes_after_base(MINUTES_PER_DAY), retweet_count=2, tags=["a"]),
    post(2, "good"),
    {"id": 2},
    post(3, "bad", in_reply_to_screen_name="ana"),
    post(3, "good", in_reply_to_screen_name="ana"),
    post(-4, "msia", source='<a href="x">A &amp; B</a> <', favorited=True),
    {},
    post(None, "malaysia"),
    post(5, user=None, entities=None),
    post(
        6, entities={"hashtags": [None, {"text": None}, {"text": ""}, {"text": "kl"}]}
    ),
    post(7, tags=["b", "a", "b", "A", "x,y"], mentions=["ana", None, "", "bo", "bo"]),
    post(8, tags=[f"t{n}" for n in range(70)]),
    *(
        post(10 + n, created_at=created_at)
        for n, created_at in enumerate(
            [
                None,
                "",
                "Mon",
                "2016-03-01T12:00:00Z",
                "Tue Feb 30 12:00:00 +0000 2016",
                "Tue MAR 01 12:00:00 +0000 2016",
                "Tue Mar 1 12:00:00 +0000 2016",
                "Tue Mar 01 12:00:00 +0000 2016\n",
                "Tue Mar 01 12:00:00 +9900 2016",
                "Xyz Feb 29 23:59:59 -0530 2016",
                "Sat Mar 12 18:30:00 +0000 2016",
                "Tue Mar 01 12:00:00 +0000 2016\N{SNOWMAN}",
            ]
        )
    ),
    *(
        post(30 + n, "elsewhere", place=place)
        for n, place in enumerate(
            [
                _make_place("[[[104.53,6.72]]]"),
                _make_place("[[[104.54,6.72]]]"),
                _make_place("[[[90.5,-10.5]],[[120.5,20.5]]]", full_name=None),
                _make_place("[]", country_code=None),
                _make_place("junk", country_code="my"),
                _make_place(None),
            ]
        )
    ),
    # Replies and hashtags a week apart, spanning a month boundary.
    *(
        post(
            40 + n,
            "bad",
            minutes_after_base(days * MINUTES_PER_DAY),
            tags=["week"],
            in_reply_to_screen_name="Bo",
        )
        for n, days in enumerate([-4, -4, 2, 3, 4, 9])
    ),
    # Boundary cases: gaps of exactly 30 minutes and of 30 minutes plus one second.
    *(
        post(50 + n, at=minutes_after_base(minutes), author="cy")
        for n, minutes in enumerate([0, 30, 30, 60 + 1 / 60])
    ),
    post(60, user={"screen_name": "di", "name": "Di", "followers_count": -(2**31)}),
    post(61, user={"screen_name": "di", "name": None, "followers_count": 2**31 - 1}),
    *(
        post(70 + n, author=name, mentions=_CHAIN[max(n - 1, 0) : n + 2])
        for n, name in enumerate(_CHAIN)
    ),
]

_BAD_LINES = [
    "",
    "connection reset",
    "null",
    '[{"id": 90}]',
    '{"id": 90, "text": "cut',
    '{"id": 90} trailing',
    '{"id": 90}{"id": 91}',
    '{"text":"a"},{"text":"b"}]},"id":90}',
    '{"limit": {"track": 5}}',
    json.dumps(post(92, retweet_count="100+")),
    json.dumps(post(93, retweet_count=2**31)),
    json.dumps(post("94")),
    json.dumps(post(95.5)),
    json.dumps(post(2**63)),
    json.dumps(post(96, text=12)),
    json.dumps(post(97, entities={"hashtags": {"text": "a"}})),
    json.dumps(
        {"ID": 98, "id": 98, "Text": "good", "created_at": format_created_at(BASE_TIME)}
    ),
    json.dumps(
        post(99, "a\N{LINE SEPARATOR}b", retweeted_status=post(1)), ensure_ascii=False
    ),
    json.dumps(post(100, place=_make_place([[[101.0, 3.25], [102.5, 4.0]]]))),
    r'{"text": "a\\nb\\\nc\r\n"}' + "\\",
]
_LINES = [json.dumps(p) for p in POSTS] + _BAD_LINES

_INVALID_UTF8_LINE = (
    json.dumps(post(200, "go?od")).encode().replace(b"?", b"\xe2\x82\xef\xbf\xbd")
)

_STAGED_POSTS = [
    row | {"landed_at": minutes_after_base(n * 170.01)}
    for n, row in enumerate(make_staged_rows(POSTS))
]

_CORPUS = [
    "id,sentiment,text",
    "",
    "1,1,good",
    "1,1,good",
    "2,0,",
    "3,0",
    '"4","1","say ""good"", twice",extra "',
    '5,1,"unclosed',
    '6,1,"closed" early',
    '7,0,a 5" bad nail \\',
    '8,0,""',
    "9,2,good",
    " 10,1,good",
    "1234567890123456789,1,good",
    "000012,0,  padded ,ignored",
    "id,sentiment,text",
]

LEXICON = {
    "en": [
        "good,3",
        "bad,-3",
        "haha,3",
        " love, +3 ,extra\t",
        "awful,-4",
        "meh,0",
        "gila,-1",
        "can't stand,-3",
        "Day,5",
        "good,none",
        "",
    ],
    "ms": [
        "suka,-2",
        "hina,-3",
        "baik,3",
        "haha,3",
        "tidak,-1",
        "baik,2",
        "suka,3",
        "gila,2",
        '"rosak,",-2',
        "besar,1234567890",
    ],
    "id": ["rain,4"],
}


def _make_stump(tree_id, feature_index, threshold):
    return [
        (tree_id, 1, False, feature_index, threshold, 0, 0.5),
        (tree_id, 2, True, -1, 0.0, 0, 0.45),
        (tree_id, 3, True, -1, 0.0, 1, 0.9),
    ]


# The trees tie on text with no scored words; a positive or negative word shifts the vote toward its class.
FOREST = [
    *_make_stump(0, 8, 0.0),
    *_make_stump(1, 9, -1.0),
    (5, 1, True, -1, 0.0, 1, 0.6),
    *_make_stump(7, 0, 100.0)[:2],
    (7, 3, False, 13, 1e9, 1, 0.7),
    (7, 6, True, -1, 0.0, 1, 0.7),
    (7, 7, True, -1, 0.0, 0, 0.1),
]

_RETWEET_FIELDS = {"hour_id": 12, "retweet_count": 1}

TABLES = {
    "staged_posts": _STAGED_POSTS + _STAGED_POSTS[4:6] * 3 + _STAGED_POSTS[23:25],
    "topic_messages": [
        *(
            message(
                b"\x00\xaa}" + line.encode() + b"\xff{",
                n,
                minutes_after_base(n // 2 * 200),
                n % 3,
            )
            for n, line in enumerate(_LINES)
        ),
        message(None, 200),
        message(b"} no object {", 201),
        message(b"{}", 202),
        message(_INVALID_UTF8_LINE, 203),
        message(json.dumps(post(201), indent=1).encode(), 204),
        message(
            post(1, "an early message with a late offset"), 205, minutes_after_base(-1)
        ),
    ],
    "landing_lines": [
        *(
            (f"FlumeData.{9 + n % 3}", 1 + n // 3, line, minutes_after_base(n * 3))
            for n, line in enumerate(_LINES[6:])
        ),
        *(
            (name, 1, json.dumps(post(300)), BASE_TIME)
            for name in [
                "FlumeData.1.tmp",
                "FlumeData.1x2",
                "flumedata.1",
                "a 100%+b=c",
            ]
        ),
    ],
    "index_updates": [
        *(
            document(n, f"t{n}", text, **_RETWEET_FIELDS)
            for n, text in enumerate(TEXTS)
        ),
        document(20, "a", "old words", hashtags="KL,kl", source="Web"),
        document(22, "a", "new words", hashtags=",KL,,KL, kl"),
        document(21, "a", "middle words"),
        document(23, "a", "invalid words", user_name=None),
        document(24, None, "words"),
        document(25, "b", "the end", date_id=None, user_location="Kuala Lumpur"),
        document(
            26, "c", "end the", source="", user_location=" KUALA", **_RETWEET_FIELDS
        ),
        document(
            27, "d", "", source="Web", user_mentions_name="Ana B,ÉVA", **_RETWEET_FIELDS
        ),
    ],
    "corpus_lines": [
        (f"{lang}.csv", n, line, lang)
        for lang in ("en", "ms")
        for n, line in enumerate(_CORPUS, 1)
    ],
    "labelled_texts": [
        *((n, ["en", "ms", "ta"][n % 3], n % 2, text) for n, text in enumerate(TEXTS)),
        *(
            (100 + n, "en", label, "good")
            for n, label in enumerate([0, 1, 1, None, -1, 4])
        ),
    ],
    "lexicon_lines": [
        (lang, n, line)
        for lang, lines in LEXICON.items()
        for n, line in enumerate(lines, 1)
    ],
    "model_nodes": FOREST,
    "saved_searches": [
        (n, *search)
        for n, search in enumerate(
            [
                ("text", "any", "GOOD good, words", None, None),
                ("text", "any", "old middle invalid", None, None),
                ("text", "all", "the THE end", None, None),
                ("text", "all", "the unknown", None, None),
                ("text", "any", "end", 20160301, 20160301),
                ("text", "any", "end", None, 20160229),
                ("text", "phrase", "the the", None, None),
                ("text", "phrase", "the, end", None, None),
                ("text", "phrase", "love", None, None),
                ("text", "any", "雲石茶 rm12.90", None, None),
                ("text", "all", "?!", None, None),
                ("text", "phrase", None, None, None),
                ("text", "fuzzy", "end", None, None),
                ("favorited", "any", "true", None, None),
                ("hashtags", "phrase", "KL,KL", None, None),
                ("hashtags", "any", "kl", None, None),
                ("user_location", "any", "kuala lumpur", None, None),
                ("user_mentions_name", "all", "éva,ANA B", None, None),
                ("id", "any", "b", None, None),
            ]
        )
    ],
}
