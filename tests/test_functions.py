"""Unit tests for column expressions. The malformed values and lines are synthetic."""

import pytest

from creditroll.functions import cells, csv_lines, text


def evaluate(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "cell string")
    return dict(df.select("cell", function("cell")).collect())


CASES = {
    cells.text: {
        None: None,
        "": None,
        r"\N": None,
        r"a\N": r"a\N",
        " ": " ",
        "None": "None",
    },
    cells.is_missing: {None: True, "": True, r"\N": True, r"\n": False, " ": False},
    cells.whole_number: {
        "90": 90,
        "90.0": 90,
        "007": 7,
        "999999999": 999_999_999,
        **dict.fromkeys(
            ["1234567890", "90.00", "90.", "-1", " 1", "1\n", "1e3", "٣", "", None]
        ),
    },
    cells.decimal_number: {
        "7": 7.0,
        "7.250": 7.25,
        **dict.fromkeys(["7,5", ".5", "7.", "NaN"]),
    },
    cells.flag: {
        "1": True,
        "1.0": True,
        "01": True,
        "0": False,
        "true": False,
        None: False,
    },
    cells.tokens: {
        "a, b,,a,": ["a", " b", "", "a", ""],
        ",": ["", ""],
        r"\N": None,
        "": None,
    },
    cells.characters_stripped: {
        '["A, B","C"]': ["A", " B", "C"],
        "[]": [""],
        r"\N": None,
    },
    cells.characters_sliced: {
        '["A, B","C"]': ["A, B", "C"],
        "[]": [""],
        "x": [""],
        r"\N": None,
    },
    cells.is_title_key: {
        "tt1": True,
        "tt": True,
        "TT1": False,
        " tt1": False,
        None: None,
    },
    text.lower_case: {"TITLE": "title", "İ": "i̇", "ΟΔΟΣ": "οδος"},
    text.words: {"Don't stop—2 夜!": ["Don", "t", "stop", "2", "夜"], "?!": []},
    text.name_key: {"  Ana   MARÍA ": "ana maría", "a\tb": "a\tb", " ": ""},
    text.folded_name: {"MARÍA": "maria", "Mari\u0301a": "maria"},
    text.trigrams: {
        "abab": ["aba", "bab"],
        "aaaa": ["aaa"],
        "🎬\n🎬": ["🎬\n🎬"],
        "ab": [],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_trigrams_do_not_split_code_points(spark):
    name = "🎬🎥a🎞b🎬"
    expected = [name[start : start + 3] for start in range(len(name) - 2)]
    assert evaluate(spark, text.trigrams, [name]) == {name: expected}


def test_valid_record_requires_correct_quoting_and_field_count(spark):
    expected = {
        "a,b,c": True,
        ",,": True,
        '"a,""b""",c\\,""': True,
        '"' + 'long ""quote"" ' * 20_000 + '",b,c': True,
        "a,b": False,
        "a,b,c,": False,
        'a,b,"c': False,
        'a,b"c,d': False,
        '"a"b,c,d': False,
    }
    assert (
        evaluate(spark, lambda line: csv_lines.is_valid_record(line, 3), expected)
        == expected
    )


def test_quotes_and_backslashes_do_not_shift_fields(spark):
    line = '"Quo ""te"", x", back\\,"a\rb"'
    schema = "a string, b string, c string"
    parsed = evaluate(
        spark, lambda column: csv_lines.parse_record(column, schema), [line]
    )
    assert tuple(parsed[line]) == ('Quo "te", x', " back\\", "a\rb")
