"""Test column expressions on edge-case strings. The malformed JSON is synthetic test data."""

from fnmatch import fnmatchcase
from itertools import product

from pyspark.sql import functions as F

from grantscope.functions.json import is_json, parse_json_object, member, read_json
from grantscope.functions.text import ascii_lower, is_uuid, matches_wildcards
from tests.support.results import create_df, rows


def evaluate_expression(spark, texts, expression) -> dict:
    return dict(
        rows(
            create_df(spark, [(text,) for text in texts], "text string").select(
                "text", expression
            )
        )
    )


def test_is_json_accepts_only_a_single_complete_value(spark):
    valid = [
        "{}",
        " [ ]\n",
        "null",
        '"x"',
        "-1.5e3",
        '{"a":1,"a":2}',
        '["\\ud83d\\ude00"]',
    ]
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "[1],[2]",
        "[1]]",
        "[1,]",
        "{'a':1}",
        "[NaN]",
        "[01]",
        '["\t"]',
        '{"a":"',
    ]
    invalid += [
        '[]],"x":[1',
        '[]],"closed":true}',
        '{}],"closed":true} <html>',
        '[],"marker"]',
        "1]",
    ]
    assert evaluate_expression(spark, valid + invalid, is_json("text")) == {
        text: text in valid for text in valid + invalid
    }


def test_type_mismatch_nulls_only_the_affected_element(spark):
    expected = {
        '{"people":[{"id":"a","extra":1},{}]}': ("a", None),
        '{"people":[7,{"id":"a"}]}': (None, "a"),
        '{"people":[{"ID":"a"}]}': (None,),
        '{"people":"nobody"}': None,
    }
    parsed = read_json("text", "struct<people: array<struct<id: string>>>")
    assert evaluate_expression(spark, expected, parsed["people"]["id"]) == expected


def test_duplicate_json_keys_keep_last_value(spark):
    expected = {
        '{"a":{"b":"first"},"c":1,"a" : {"b":"second","\\u0062":"third"}}': "third",
        '{"a":{"b":"\\"b\\": \\\\","c":{"b":"nested"}}}': '"b": \\',
        '{"a":{"b":"first"},"a":["b"]}': None,
    }
    extracted = F.try_variant_get(
        member(parse_json_object("text"), "a", "b"), "$", "string"
    )
    assert evaluate_expression(spark, expected, extracted) == expected


def test_wildcards_agree_with_fnmatch(spark):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product("a.\n", repeat=length)
    ] + ["\\", "\U0001f600"]
    patterns = [
        "".join(chars)
        for length in range(5)
        for chars in product("a.*?\\", repeat=length)
    ]
    df = create_df(spark, product(texts, patterns), "text string, pattern string")
    matches = rows(df.filter(matches_wildcards(F.col("text"), F.col("pattern"))))
    assert matches == {pair for pair in product(texts, patterns) if fnmatchcase(*pair)}


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    text, pattern = "a" * 200, "*a" * 40 + "*b"
    assert evaluate_expression(
        spark, [text], matches_wildcards(F.col("text"), F.lit(pattern))
    ) == {text: False}


def test_is_uuid(spark):
    uuid = "0123abcd-0123-4567-89ab-0123456789ab"
    expected = {
        uuid: True,
        uuid.upper(): True,
        uuid + "\n": False,
        uuid.replace("-", ""): False,
        f"{{{uuid}}}": False,
    }
    assert evaluate_expression(spark, expected, is_uuid(F.col("text"))) == expected


def test_ascii_lower_leaves_non_ascii_unchanged(spark):
    assert evaluate_expression(spark, ["AÉİz"], ascii_lower("text")) == {"AÉİz": "aÉİz"}
