"""Tests that the arithmetic evaluator returns correct results and does not hang on pathological input."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.step_by_step import reference_evaluate
from tracelake.functions.arithmetic import evaluate

EXPRESSION_TOKENS = [
    "0",
    "1",
    "2",
    "7",
    "99",
    ".",
    ".5",
    " ",
    "+",
    "-",
    "*",
    "/",
    "**",
    "//",
    "(",
    ")",
]


@pytest.mark.parametrize(
    "expression, text",
    [
        ("15*4", "60"),
        ("4/2", "2.0"),
        ("-7//2", "-4"),
        ("2**3**2", "512"),
        ("-2**2", "-4"),
        ("1**10**99", "1"),
    ],
)
def test_evaluates_valid_expressions(expression, text):
    assert str(evaluate(expression)) == text


@pytest.mark.parametrize(
    "expression",
    ["", "01", "2(3)", "()", "...", "1/0", "(-8)**.5", "9**9**9", "10**101/10"],
)
def test_rejects_invalid_or_out_of_range_expressions(expression):
    with pytest.raises((ValueError, ArithmeticError)):
        evaluate(expression)


def test_evaluates_long_and_deeply_nested_expressions():
    assert evaluate("+".join(["1"] * 50_000)) == 50_000
    assert evaluate("(" * 5_000 + "-" * 5_000 + "7" + ")" * 5_000) == 7


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(EXPRESSION_TOKENS), max_size=9).map("".join))
def test_matches_recursive_descent_reference(expression):
    try:
        value = evaluate(expression)
    except (ValueError, ArithmeticError):
        value = None
    assert repr(value) == repr(reference_evaluate(expression))
