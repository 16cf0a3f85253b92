"""Strict number parsing and comma tokenising against plain-Python versions of the same rules."""

import unicodedata

import pytest
from rivulet.plans import numbers
from rivulet.sources.tables import read_table

LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


def parse_like_java(s):
    """Long.parseLong: optional single sign, one or more Unicode decimal digits, 64-bit range."""
    if s is None:
        return None
    body = s[1:] if s[:1] in ("+", "-") else s
    if not body or any(unicodedata.category(c) != "Nd" for c in body):
        return None
    n = int("".join(str(unicodedata.decimal(c)) for c in body))
    n = -n if s[0] == "-" else n
    return n if LONG_MIN <= n <= LONG_MAX else None


def split_like_java(s):
    """String.split(","): split at every comma, then drop empty tokens from the end."""
    parts = s.split(",")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


def wrap(n):
    n = (2 * n) & ((1 << 64) - 1)
    return n - (1 << 64) if n >= (1 << 63) else n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_number_jobs_match_python(spark, request, which):
    base = request.getfixturevalue(which)
    lines = read_table(spark, base, "number_lines").collect()
    want = {r.line_id: parse_like_java(r.value) for r in lines}
    got = {r.line_id: (r.parsed, r.valid) for r in numbers.parse_long_values(spark, base).collect()}
    assert got == {k: (v, v is not None) for k, v in want.items()}
    doubled = {r.line_id: r.doubled for r in numbers.map_double_numbers(spark, base).collect()}
    assert doubled == {k: wrap(v) for k, v in want.items() if v is not None}
    branches = {r.line_id: (r.number, r.branch) for r in numbers.split_numbers_by_sign(spark, base).collect()}
    assert branches == {k: (v, "positive" if v > 0 else "non_positive")
                        for k, v in want.items() if v is not None}
