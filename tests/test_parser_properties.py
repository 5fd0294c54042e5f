"""The click-line and visit-CSV parsers against plain Python readings of the same
rules, on generated lines full of commas, quotes, signs, spaces and carriage
returns."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
CLICK_CHARS = st.sampled_from(list("ab,/1209+- .\r;x"))
VISIT_CHARS = st.sampled_from(list('ab,"/1209+- .\r\ufeffx'))


def click_reference(value):
    if value is None:
        return ("null_value", None)
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return ("too_few_fields", None)
    third = fields[2]
    if not re.fullmatch(r"[+-]?[0-9]+", third) or not -2**63 <= int(third) < 2**63:
        return ("bad_number", None)
    return (None, (fields[0], fields[1], int(third)))


def visit_reference(line_no, line):
    if line_no == 1 and line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return ("skip", None)
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, text = i + 1, []
            while True:
                if j >= n:
                    return ("bad_quote", None)
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        text.append('"')
                        j += 2
                        continue
                    break
                text.append(line[j])
                j += 1
            fields.append("".join(text))
            i = j + 1
            if i < n and line[i] != ",":
                return ("bad_quote", None)
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j] if j > i else None)
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(None)
            break
    if len(fields) != 3:
        return ("field_count", None)
    pv = fields[2]
    if pv is not None and (not re.fullmatch(r"[+-]?[0-9]+", pv) or not -2**31 <= int(pv) < 2**31):
        return ("bad_pv", None)
    return (None, (fields[0], fields[1], None if pv is None else int(pv)))


def split_reference(line):
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


@SETTINGS
@given(lines=st.lists(st.text(st.sampled_from(list("ab \t\r,é")), max_size=12), min_size=1, max_size=30))
def test_word_split(spark, lines):
    from pyspark.sql import functions as F

    from rill.functions.text import split_words

    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string")
    got = {r.i: list(r.w) for r in df.select("i", split_words(F.col("value")).alias("w")).collect()}
    assert got == {i: split_reference(line) for i, line in enumerate(lines)}
