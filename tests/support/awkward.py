"""Synthetic edge-case rows for every rule. Many are intentionally malformed."""

import json
import math
import random
from datetime import datetime, timedelta

BOM = "\N{BYTE ORDER MARK}"
MEASURE = "CO₂ emissions (t/person)"
WEEK_1 = datetime(2025, 3, 4)
WEEK_2 = datetime(2025, 3, 12)
WEEK_4 = datetime(2025, 3, 26)
NOON = 1_741_089_600
DEEP = '{"a": [' * 7 + '1.50, "]"' + "]}" * 7

BROKEN_JSON = [
    "{bad}",
    "{'id':1}",
    '{"id":1,}',
    '{"id":1} x',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1},{"seal":"1"}]}',
    '{"id":1}]',
    '{"id":NaN}',
    '{"id":01}',
    '{"title":"a\tb"}',
    '{"title":"\\x"}',
    '{"title":"cut',
    '[{"id":1}]',
    "null",
    "7",
    "\f",
]
ODD_EVENTS = [
    "{}",
    ' { "id" : "7" , "bot" : "true" , "title" : 1.50 , "comment" : [1, 1e3, "\\u00e9"] } ',
    '{"id":1.0,"namespace":-0,"bot":1,"minor":"yes","timestamp":" 5","user":null}',
    '{"id":9223372036854775807,"namespace":9223372036854775808,"timestamp":"007","type":true}',
    '{"id":1e3,"title":"null","comment":"","server_name":"a \\"b\\" \\\\ \\n \\ud83d\\ude00"}',
    '{"ID":1,"Title":"other","":2,"_raw":"x","_rescued_data":1,"ingested_at":2,"a.b`c":3}',
    '{"meta":{"title":"inner","id":5},"gone":null,"${env:HOME}":1,"ingest_batch":"mine"}',
    f'{{"title":{DEEP},"id":3,"namespace":{DEEP} }}',
    '{"title":"line\N{LINE SEPARATOR}separator","bot":"",\r"minor":false}',
]


def csv_files():
    header = f"Entity,Code,Year,{MEASURE}"
    revision = (
        f"{header}\nAland,007,2015,2.5\nAland,007,2015,3.5\nPoland,XPL,2015,1e1\n"
    )
    return [
        ("z/only header.csv", WEEK_1, "Entity,Never Filled\n"),
        ("z/empty.csv", WEEK_1, ""),
        ("z/blank.csv", WEEK_1, f"{BOM}\r\n\n"),
        (
            "z/typed.csv",
            WEEK_1,
            "n,x,flag,day,late\n1,1.5,true,2024-02-29,\n-07,2,false,,",
        ),
        (
            "z/misfits.csv",
            WEEK_2,
            "N,X,FLAG,DAY,late\n1.5,NaN,True,2023-02-29,4\n 1,1e999,1,x,5\n",
        ),
        (
            "z/a{b}*?[1]%20+é.csv",
            WEEK_1,
            f'{BOM}\n"Entity",Year\r\n"a\r\nb","2011"\n \n""\n,\n',
        ),
        (
            "z/k=v/q.csv",
            WEEK_2,
            f'{header}\n"x, ""y""\n\n""",a\\,2012.0,.5,beyond\n"",,2013\n',
        ),
        (
            "z/n.csv",
            WEEK_2,
            'a b,a-b,A_B_2,,( ),"x\ny",a b,load_date,_raw\n1,2,3,4,5,6,7,8,9\n',
        ),
        (
            "z/variants.csv",
            WEEK_4,
            f"ENTITY,entity, Year,year,{MEASURE}\nB,C,2001,2020,1\n",
        ),
        ("z/first.csv", WEEK_2 + timedelta(microseconds=2), revision),
        (
            "z/second.csv",
            WEEK_2 + timedelta(microseconds=1),
            revision.replace("3.5", "9"),
        ),
        ("z/tie a.csv", WEEK_4, f"{header}\nTied,,2020,5\n"),
        ("z/tie b.csv", WEEK_4, f"{header}\nTied,,2020,4\n{header}\n"),
        (
            "z/on cutoff.csv",
            datetime(2025, 3, 20),
            f"{header}\n ,,99999999999999999999,3\n",
        ),
        ("z/_a=b.csv", WEEK_1, revision),
        ("z/_metadata.csv", WEEK_1, revision),
        ("z/.hidden/x.csv", WEEK_1, revision),
        ("z/x.csv.gz", WEEK_1, revision),
    ]


def json_files():
    lines = [
        '{"Entity":1.50,"Year":"2012","tags":"[1]","source.info":"{\\"agency\\":\\"x\\"}"}',
        f'{{"entity":"first","Entity":"second","YEAR":2015,"{MEASURE}":"2e0"}}',
        '{"tags":[null,[1],{}]}',
        f'{{"Entity":"","Year":2015,"{MEASURE}":1,"source.info":{{"agency":1.0,"Agency":2,"":3}}}}',
        '{"( )":1,"a b":1,"A-B":2,"void":{},"big":99999999999999999999,"huge":1e999,"tags":{}}',
        f'{{"deep":{DEEP},"mixed":[1,2.5],"mixed[]":3,"source.info":[1]}}',
    ]
    return [
        ("z/odd.json", WEEK_4, "\r\n".join(lines + [" \t"] + BROKEN_JSON)),
        ("z/empty.json", WEEK_1, ""),
    ]


def event_files():
    content = "\n".join(ODD_EVENTS + BROKEN_JSON) + "\n"
    return [
        ("z/b.json", WEEK_1, content),
        ("z/a.json", WEEK_1 + timedelta(microseconds=1), content),
        ("z/c.json", WEEK_1, content),
        ("z/0 later copy.json", WEEK_4, content),
        ("z/without last line feed.json", WEEK_4, content[:-1]),
        ("z/blank.json", WEEK_2, " \n\r\n"),
    ]


def feed_lines():
    def make_entry(offset, partition=0, topic="t"):
        return {"topic": topic, "partition": partition, "offset": offset}

    offset_lists = [
        [
            make_entry(0),
            make_entry(65_535),
            make_entry(65_536),
            make_entry(2**63 - 1),
            5,
            None,
        ],
        [
            make_entry("3"),
            make_entry(4.0),
            make_entry(-1),
            make_entry(9, partition="0"),
            make_entry(9, topic=1),
        ],
        [make_entry(1, topic=""), make_entry(3, topic=""), [make_entry(2, topic="")]],
    ]
    lines = [
        *(f"data: {text}" for text in BROKEN_JSON + ODD_EVENTS * 3),
        *(
            "DATA: {}",
            "data:data:{}",
            "\xa0data:\N{EM SPACE}{}\N{IDEOGRAPHIC SPACE}\r",
            "{}",
        ),
        *("\xa0", " retry: 5", "Event: message", ":", "data:"),
        *(f"id:{json.dumps(entries)}" for entries in offset_lists),
        *(
            f" id: {json.dumps([make_entry(20)])}",
            f"id: {json.dumps([make_entry(30)])} x",
            "id: [ ]",
        ),
    ]
    return [(-number, -1, WEEK_2, line) for number, line in enumerate(lines, start=1)]


def web_responses():
    header = "entity,year,emissions_total_per_capita"
    bodies = [
        f"{header}\nA,2010,1\nA,2010,2\nB,2010,\nC,2010,0\n",
        f"{header}\nA,2010,2.0\nB,2010,n/a\nC,2010,-0\n",
        None,
        f"{header}\nA,2010,2\nB,2010,3\n,2010,1\nD,x,1\n",
        f'{BOM}Entity,{header},year\r\nx,A,2010,,1999\r\nx,"Po""land",2011,4\r\nx,Poland,2011,4',
    ]
    documents = [
        '\n{"title":"", "columns":{"a":{"type":1,"unit":"\\u00b5"},"b":null,"c":"{}","":{}}}\n',
        '{"title":5,"columns":{"a":{"type":""}}}',
        '{"columns":"{\\"a\\":{}}"}',
        *(
            " null ",
            '"text"',
            "",
            None,
            "1 2",
            "1,2",
            '1,"2"]}',
            "{} x",
            "NaN",
            f"{BOM}{{}}",
        ),
    ]
    fetch_times = [WEEK_1, WEEK_1, WEEK_2, WEEK_4, WEEK_4]
    rows = [
        *(
            ("u/data", "csv", time, 200, 20_000, body)
            for time, body in zip(fetch_times, bodies)
        ),
        ("u/data", "csv", WEEK_4, 400, 1, bodies[0]),
        ("u/never", "csv", WEEK_4, None, 1, bodies[0]),
        ("u/redirect", "csv", WEEK_4, 399, 1, bodies[0]),
        *(
            (f"u/{n}", "metadata", WEEK_1, 200, 15_000, d)
            for n, d in enumerate(documents)
        ),
        ("u/0", "metadata", WEEK_2, 200, 15_001, "{}"),
        ("u/0", "metadata", WEEK_4, 200, 1, "{"),
    ]
    return [(10**9 + number, *row) for number, row in enumerate(rows)]


def emissions_panel():
    edge_values = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 1e-7, 1e21]
    names = [None, "", "  ", " Poland", "poland", 'a,"b"\nc']
    names += ["\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
    return [
        *(("Poland", "", 2015, value) for value in edge_values[:-1]),
        *(
            (name, None, year, 7000.0)
            for name in names
            for year in (2009, 2010, 2010, 2011, None)
        ),
        *(("Odd", "\\N", 2010 + n, value) for n, value in enumerate(edge_values)),
        *(
            ("Gaps", "G", year, float(year % 7))
            for year in (-5, 1990, 2001, 2013, 2014, 10**12)
        ),
        *(("Island", "I", year, 2.0 + year % 2) for year in (3000, 3001)),
    ]


def wiki_changes():
    def make_change(**overrides):
        defaults = {
            "id": 1,
            "type": "edit",
            "title": "Page",
            "namespace": 0,
            "comment": None,
            "user": "Ann",
            "bot": False,
            "minor": None,
            "server_name": "odd.example",
            "timestamp": NOON,
            "rescued": None,
            "ingested_at": WEEK_1,
        }
        return tuple({**defaults, **overrides}.values())

    null_fields = dict.fromkeys(["id", "namespace", "bot", "timestamp"])
    comments = ["", " ", "\\N", '"', "a\r\nb\rc\n", "\0", f"{BOM}#,"]
    comments += ["[[a|b|c]][[[d]]][[|e]][[Page]]"]
    rescued = [
        *(
            "",
            "{}",
            "[1]",
            "not json",
            '{"id":null}',
            '{"bot":"YES","minor":0,"x":1.50}',
        ),
        '{"id":"7.0","namespace":"1.00","timestamp":"2025-03-04T05:06:07Z"}',
        '{"id":"9223372036854775808","bot":" no","timestamp":"2025-02-30T00:00:00Z"}',
        '{"id":-3.0,"timestamp":"2025-03-04T24:00:00Z","Bot":"no"}',
    ]
    linked_users = random.Random(1).sample([f"link {n}" for n in range(40)], 40)
    time_offsets = (-1, 0, 1800, 3600, 3601, 5402)
    return [
        (None,) * 11 + (WEEK_4 + timedelta(microseconds=1),),
        *(make_change(comment=comment, id=-(2**63)) for comment in comments),
        *(make_change(rescued=text, **null_fields) for text in rescued),
        make_change(rescued='{"id":"5","bot":"yes"}'),
        *(
            make_change(server_name=site, id=2)
            for site in ("ODD.example", " odd.example ", "", None)
        ),
        *(make_change(user="", timestamp=time, id=3) for time in (-3601, -1, 0, 2**33)),
        *(
            make_change(user="Bob", title="New", timestamp=NOON + s, id=s)
            for s in time_offsets
        ),
        *(
            make_change(type="new", title="New", ingested_at=time)
            for time in (WEEK_2, WEEK_4)
        ),
        make_change(user="Cy", title="New", timestamp=NOON + 1, ingested_at=WEEK_4),
        make_change(type="new", title="Midnight", timestamp=NOON + 43_199),
        make_change(
            user="Bob", title="Midnight", timestamp=NOON + 43_201, ingested_at=WEEK_4
        ),
        *(make_change(user=user, ingested_at=WEEK_4) for user in ("Bob", None)),
        *(
            make_change(user=user, title=f"p{n + k}")
            for n, user in enumerate(linked_users)
            for k in (0, 1)
        ),
    ]


def folder_listings():
    names = ["b.json", "B.csv", "a.csv ", "a.csv\n", ".csv", "a.CSV", "a.json/"]
    return [("z/mixed", name, 1, WEEK_1) for name in names] + [
        ("z/blank", "", None, None)
    ]


def nested_files():
    week_1_lines = [
        '{"report_id":1,"later":[],"hollow":{},"wrap":{"list":[{}],"n":1},"never":null}',
        '{"report_id":2,"grid":[[]],"nulls":[null],"mixed":{"a":1},"_raw":{"x":true}}',
        f'{{"mixed":[1],"deep":{DEEP}}}',
    ]
    week_2_lines = [
        '{"report_id":"3","later":[{"k":1.50},null],"hollow":{"on":true},"never":{"a": 1}}',
        '{"report_id":1.5,"wrap":{"list":[{"x":[1,2]},7,"{}"],"n":"[]"},"grid":[[1],[],{}]}',
        '{"nulls":[1, {"a" :2}],"_raw":{"x":"yes"},"hollow":"{\\"on\\":false}","later":{"k":1}}',
    ]
    week_4_lines = [
        '{"later":[{"k":"1e999","new":9223372036854775808}],"grid":[["2",2.5]]}',
        *BROKEN_JSON,
    ]
    return [
        (f"z/{week:%d}.json", week, "\n".join(lines))
        for week, lines in (
            (WEEK_1, week_1_lines),
            (WEEK_2, week_2_lines),
            (WEEK_4, week_4_lines),
        )
    ]
