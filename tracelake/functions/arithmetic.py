"""Arithmetic evaluator for the calculator tool. Expressions are evaluated in linear time and never run as code."""

import operator
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

MAX_MAGNITUDE = 1e100
# Any base of magnitude 2 or more exceeds MAX_MAGNITUDE before reaching this exponent.
MAX_EXPONENT = 333

_TOKEN_PATTERN = re.compile(r"([0-9]+\.?[0-9]*|\.[0-9]+)|(\*\*|//|[^ ])")
# Maps each operator to its precedence and implementation.
_OPERATIONS = {
    "+": (1, operator.add),
    "-": (1, operator.sub),
    "*": (2, operator.mul),
    "/": (2, operator.truediv),
    "//": (2, operator.floordiv),
    "sign": (3, operator.mul),
    "**": (4, operator.pow),
}


def evaluate(expression: str) -> int | float:
    """Evaluate an arithmetic expression, raising ValueError or ArithmeticError if it is invalid or out of range."""
    operands = []
    operators = []
    expects_operand = True

    def apply_operators(min_precedence: int) -> None:
        while (
            operators
            and operators[-1] != "("
            and _OPERATIONS[operators[-1]][0] >= min_precedence
        ):
            symbol = operators.pop()
            right = operands.pop()
            left = operands.pop()
            if symbol == "**" and abs(left) >= 2 and right > MAX_EXPONENT:
                raise OverflowError("number out of range")
            operands.append(_check_range(_OPERATIONS[symbol][1](left, right)))

    for number, symbol in _TOKEN_PATTERN.findall(expression):
        if expects_operand and number:
            operands.append(
                _check_range(float(number) if "." in number else int(number, 0))
            )
            expects_operand = False
        elif expects_operand and symbol in ("+", "-"):
            operands.append(int(f"{symbol}1"))
            operators.append("sign")
        elif expects_operand and symbol == "(":
            operators.append(symbol)
        elif not expects_operand and symbol in _OPERATIONS:
            # Exponentiation is right-associative, so an earlier `**` stays on the stack.
            apply_operators(_OPERATIONS[symbol][0] + (symbol == "**"))
            operators.append(symbol)
            expects_operand = True
        elif not expects_operand and symbol == ")":
            apply_operators(0)
            if not operators:
                raise ValueError("unbalanced brackets")
            operators.pop()
        else:
            raise ValueError(f"unexpected {number or symbol}")
    if expects_operand or "(" in operators:
        raise ValueError("incomplete expression")
    apply_operators(0)
    return operands[0]


def calculate(expression: Column) -> Column:
    """Evaluate each expression to a (`value`, `text`) struct. On failure, `value` is null and `text` is the error."""

    @pandas_udf("value double, text string")
    def calculator(expressions: pd.Series) -> pd.DataFrame:
        results = {text: _outcome(text) for text in expressions.dropna().unique()}
        return pd.DataFrame(
            [results.get(text, (None, None)) for text in expressions],
            columns=["value", "text"],
        )

    return calculator(expression)


def _check_range(value: int | float | complex) -> int | float:
    if isinstance(value, complex) or abs(value) > MAX_MAGNITUDE:
        raise OverflowError("number out of range")
    return value


def _outcome(expression: str) -> tuple[float | None, str]:
    try:
        value = evaluate(expression)
    except (ValueError, ArithmeticError) as error:
        return None, str(error)
    return float(value), str(value)
