"""Edge-case tests for column expressions. All inputs are synthetic, and many are intentionally malformed."""

import base64
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clerkwork.functions import dates, paths, text, urls, xml
from clerkwork.functions.json import (
    parse_json_object,
    parse_json_object_array,
    number_value,
    quote_json_string,
    string_value,
)
from clerkwork.plans.share.attachments import mime_base64
from tests.support import evaluate_expression, session_settings


@pytest.fixture
def check(spark):
    def assert_expression_results(
        expression, cases: dict, schema: str = "value string"
    ):
        assert (
            dict(
                zip(cases, evaluate_expression(spark, expression, list(cases), schema))
            )
            == cases
        )

    return assert_expression_results


def test_lines(check):
    cases = {
        None: [],
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\n\r\nb\n": ["a", "", "b"],
        "a\rb\r": ["a\rb\r"],
        "a\r\r\n": ["a\r"],
    }
    check(text.lines("value"), cases)


def test_is_blank_matches_unicode_whitespace(check):
    check(
        text.is_blank("value"),
        {
            None: True,
            "": True,
            "\t\xa0\u3000\u2028": True,
            "\u200b": False,
            " a ": False,
        },
    )


def test_match_key_preserves_leading_spaces(check):
    check(text.match_key("value"), {"  drv  ": "  DRV", "a\t": "A\t", None: None})


def test_composite_key_preserves_null_positions(check):
    check(
        text.build_composite_key("-", "a", "b"),
        {("1", "X"): "1-X", (None, "X"): "-X", (None, None): "-"},
        "a string, b string",
    )


def test_vowel_consonant_alternation(check, spark):
    cases = {
        "ateciyu": True,
        "": True,
        "a": True,
        "ba": True,
        "boo": False,
        "Ab": False,
        "a🙂a": True,
        "🙂": True,
        "bé": False,
    }
    check(text.alternates("value"), cases)
    text.register_sql_functions(spark)
    check(F.expr("alternates(value)"), cases)


def test_parse_integer_date(check):
    cases = {
        20200229: date(2020, 2, 29),
        20190229: None,
        20201301: None,
        0: None,
        None: None,
        2020101: None,
        -20200101: None,
    }
    check(
        dates.parse_integer_date("value"),
        cases | {15821010: date(1582, 10, 10), 120200101: None},
        "value int",
    )


def test_iso_date_and_timestamp_parsing_is_strict(check):
    invalid = dict.fromkeys(
        [
            "2020-3-7",
            "2020-02-30",
            " 2020-03-07",
            "2020-03-07\n",
            "2020",
            "0000-01-01",
            "",
            None,
        ]
    )
    check(dates.parse_iso_date("value"), invalid | {"2020-03-07": date(2020, 3, 7)})
    invalid |= dict.fromkeys(
        [
            "2020-03-07T09:05:00",
            "2020-03-07 24:00:00",
            "2020-03-07 09:05:60",
            "2020-03-07 09:05",
        ]
    )
    check(
        dates.parse_iso_timestamp("value"),
        invalid | {"2020-03-07 09:05:01": datetime(2020, 3, 7, 9, 5, 1)},
    )


def test_timestamps_ignore_session_time_zone(check, spark):
    dst_gap_case = {"8 March 2020, at 02:30": datetime(2020, 3, 8, 2, 30)}
    invalid = [
        "31 February 2020, at 10:00",
        "7 Mar 2020, at 09:05",
        "7 March 2020",
        "7 March 2020, at 24:00",
        "yesterday",
        None,
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(
            dates.parse_long_form_timestamp("value"),
            dst_gap_case | dict.fromkeys(invalid),
        )
        check(
            dates.seconds_between(
                dates.timestamp_ntz_literal("2020-03-08"),
                dates.parse_iso_timestamp("value"),
            ),
            {"2020-03-09 00:00:00": 86400},
        )


def test_path_parts(check):
    parts = F.array(
        paths.parent_path("value"), paths.file_name("value"), paths.extension("value")
    )
    check(
        parts,
        {
            "/a.b/é.TAR.GZ": ["/a.b", "é.TAR.GZ", "gz"],
            "bare": ["", "bare", ""],
            "/x.y/z": ["/x.y", "z", ""],
            "/.rc": ["", ".rc", "rc"],
        },
    )
    check(
        paths.self_and_ancestors("value"),
        {"/a/b": ["", "/a", "/a/b"], "a": ["a"], "a//b": ["a", "a/", "a//b"]},
    )


def test_resolve_urls_matches_rfc_3986_examples(check):
    cases = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "g?y#s": "http://a/b/c/g?y",
        "#s": "http://a/b/c/d;p?q",
        ";x": "http://a/b/c/;x",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../g": "http://a/b/g",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "g.": "http://a/b/c/g.",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
        " \tHTTP://B/x//../y ": "HTTP://B/x/y",
    }
    check(urls.resolve_urls(F.lit("http://a/b/c/d;p?q"), F.array("value"))[0], cases)
    check(
        urls.resolve_urls(F.lit("http://a?q/r#f"), F.array("value"))[0],
        {"g": "http://a/g", "": "http://a?q/r"},
    )


def test_is_in_domain(check):
    in_domain_urls = [
        "https://x.example",
        "HTTP://Sub.X.Example:80/a",
        "https://user@x.example?q",
    ]
    rejected_urls = [
        "https://notx.example/",
        "https://x.example@evil.example/",
        "ftp://x.example/",
        "https://e.example/x.example",
    ]
    check(
        urls.is_in_domain(urls.extract_http_host("value"), F.lit("x.example")),
        dict.fromkeys(in_domain_urls, True) | dict.fromkeys(rejected_urls, False),
    )


def test_json_array_parsing_requires_well_formed_array_of_objects(check):
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}][]",
        "[{}],[]",
        "[{}]]",
        "[{},]",
        "[{},1]",
        "[{},null]",
        "[[]]",
        "[{'a':1}]",
        '[{"a":NaN}]',
    ]
    check(
        F.array_size(parse_json_object_array("value", "a: variant")),
        dict.fromkeys(invalid) | {"[]": 0, ' [{"b":[1]},{"a":1,"a":2}]\n': 2},
    )


def test_json_field_types_are_not_coerced(check):
    field = parse_json_object("value", "a: variant")["a"]
    check(
        string_value(field),
        {
            '{"a":"\\u00e9"}': "é",
            '{"a":7}': None,
            '{"a":["x"]}': None,
            '{"A":"x"}': None,
            '{"a":"x"} y': None,
        },
    )
    numeric_cases = {
        '{"a":1.005}': Decimal("1.01"),
        '{"a":-1.005}': Decimal("-1.01"),
        '{"a":2e2}': 200,
        '{"a":"7"}': None,
        '{"a":true}': None,
        '{"a":1e300}': None,
    }
    check(number_value(field, "decimal(18,2)"), numeric_cases)


def test_json_strings_are_escaped_minimally(check):
    values = ["", 'a"b\\', "\\u001F", "é🙂/\x7f\u2028", "".join(map(chr, range(32)))]
    check(
        quote_json_string("value"),
        {value: json.dumps(value, ensure_ascii=False) for value in values},
    )


def test_extract_complete_xml_elements(check):
    locations = F.transform(
        xml.extract_complete_elements("value", "url"),
        lambda entry: xml.extract_child_texts(entry, "loc")[0],
    )
    cases = {
        "<urlset><url ><loc>a</loc></url><url><loc>b</loc></ur": ["a"],
        "<url/><url a='>/'><loc lang=\"x\"> a </loc></url >": ["", " a "],
        "<!-- <url><loc>no</loc></url> --><url><loc><![CDATA[a&amp;</url>]]>b</loc></url>": [
            "a&amp;</url>b"
        ],
        "<url><image><loc>no</loc></image><i:loc>no</i:loc><x/><loc>yes</loc><loc>no</loc></url>": [
            "yes"
        ],
        "<url><loc>cut<url><loc>&amp;lt;&#233;&#x1F642;&#0;&nope;</loc></url>": [
            "&lt;é🙂\ufffd&nope;"
        ],
    }
    check(locations, cases)


def test_long_values_do_not_cause_regex_stack_overflow(spark):
    document = (
        "<url>" + "<x>y</x>" * 50_000 + "<loc>" + "a&amp;" * 50_000 + "</loc></url>"
    )
    location = xml.extract_child_texts(
        xml.extract_complete_elements("value", "url")[0], "loc"
    )[0]
    assert evaluate_expression(spark, location, [document]) == ["a&" * 50_000]


def test_illegal_xml_character_escaping_round_trips(check):
    rng = random.Random(1)
    fragments = ["\0", "\x1f", "\uffff", "_", "x", "_x0001", "_x005F_", "_xFFFE_", "é"]
    values = ["".join(rng.choices(fragments, k=5)) for _ in range(300)]
    check(
        xml.restore_illegal_characters(xml.protect_illegal_characters(F.col("value"))),
        dict(zip(values, values)),
    )


@pytest.mark.parametrize("chunked", ["true", "false"])
def test_mime_base64_line_wrapping(check, spark, chunked):
    payloads = [
        random.Random(size).randbytes(size) for size in (0, 1, 56, 57, 58, 114, 1000)
    ]
    with session_settings(spark, {"spark.sql.chunkBase64String.enabled": chunked}):
        check(
            mime_base64("value"),
            {payload: base64.encodebytes(payload).decode() for payload in payloads},
            "value binary",
        )
