"""Checking and translating model-written rule conditions.

A condition is a small arithmetic/boolean expression over the eleven rule
inputs, e.g. ``"0 < ret < 0.01"`` or ``"macd_diff ** 2 > 0.1 and not low > vwap"``.
Python's own ``ast`` parser reads it (the grammar is a subset of Python's);
the tree is checked against the allowed node kinds and names, then rendered
as a Spark SQL expression with NULL-safe semantics:

* ``**`` becomes ``pow`` (NULL where it is infinite or not a number),
* numbers beyond the range of a double are infinite,
* chained comparisons become ``AND`` chains,
* ``/`` becomes ``try_divide`` (division by zero gives NULL),
* a NULL input, quotient or power anywhere makes the whole condition false,
  even under ``not``, ``!=`` or beside a true branch of ``or``.
"""

from __future__ import annotations

import ast
import math
import re

# The rule inputs a condition may name (case-sensitive).
RULE_NAMES = ("close", "vwap", "sma", "macd", "macd_signal", "macd_diff",
              "high", "low", "hl_range", "intraday_vol", "ret")

_CMP = {ast.Lt: "<", ast.LtE: "<=", ast.Gt: ">", ast.GtE: ">=", ast.Eq: "=", ast.NotEq: "!="}
_BIN = {ast.Add: "+", ast.Sub: "-", ast.Mult: "*"}


# What a condition is written in: plain decimal numbers, names, operators and spaces.
_TOKEN = re.compile(r"(?P<number>(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)(?![\w.])|(?P<name>[^\W\d]\w*)"
                    r"|\*\*|[<>=!]=|[-+*/<>()]|\s+")


class _Reject(Exception):
    pass


def _shape(node) -> None:
    """Raise unless ``node`` uses only the allowed grammar (names unchecked)."""
    if isinstance(node, ast.Expression):
        return _shape(node.body)
    if isinstance(node, ast.BoolOp) and isinstance(node.op, (ast.And, ast.Or)):
        for v in node.values:
            _shape(v)
        return
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.Not, ast.USub)):
        return _shape(node.operand)
    if isinstance(node, ast.BinOp) and isinstance(node.op, (ast.Add, ast.Sub, ast.Mult, ast.Div, ast.Pow)):
        _shape(node.left)
        return _shape(node.right)
    if isinstance(node, ast.Compare) and all(type(o) in _CMP for o in node.ops):
        _shape(node.left)
        for c in node.comparators:
            _shape(c)
        return
    if isinstance(node, ast.Name):
        return
    if isinstance(node, ast.Constant) and type(node.value) in (int, float):
        return
    if isinstance(node, ast.Constant) and node.value in (True, False, None) and type(node.value) is not int:
        return  # a word such as True: treated as a name, rejected below
    raise _Reject(type(node).__name__)


def _names(text: str) -> set[str] | None:
    """The names in a condition as they are written, or None if it holds anything that the grammar lacks.

    The parser reads more than the grammar allows, such as ``0j``, and takes
    full-width letters for plain ones; so the text is checked by itself.
    """
    names, at = set(), 0
    while at < len(text):
        token = _TOKEN.match(text, at)
        if not token or (token["number"] and not token["number"].isascii()):
            return None
        if token["name"]:
            names.add(token["name"])
        at = token.end()
    return names - {"and", "or", "not"}


def check_condition(text) -> str:
    """'ok', 'syntax' (does not fit the grammar, empty included) or
    'unknown_name' (fits, but names something other than a rule input)."""
    names = _names(text.strip()) if text else None
    if names is None:
        return "syntax"
    try:
        _shape(ast.parse(text.strip(), mode="eval"))
    except (SyntaxError, ValueError, _Reject, RecursionError, MemoryError):
        return "syntax"
    return "unknown_name" if names - set(RULE_NAMES) else "ok"


def _is_bool(node) -> bool:
    return (isinstance(node, (ast.BoolOp, ast.Compare))
            or (isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Not)))


def _value(node: ast.Constant) -> float:
    """A number as a double; one beyond its range is infinite."""
    try:
        return float(node.value)
    except OverflowError:
        return math.inf


def _num(node) -> str:
    """Render a node used as a number (booleans count as 1/0)."""
    if _is_bool(node):
        return f"CAST({_bool(node)} AS DOUBLE)"
    if isinstance(node, ast.Name):
        return f"`{node.id}`"
    if isinstance(node, ast.Constant):
        return f"CAST('{_value(node)!r}' AS DOUBLE)"
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub):
        return f"(- {_num(node.operand)})"
    if isinstance(node, ast.BinOp):
        a, b = _num(node.left), _num(node.right)
        if isinstance(node.op, ast.Div):
            return f"try_divide({a}, {b})"
        if isinstance(node.op, ast.Pow):
            return f"get(filter(array(pow({a}, {b})), v -> abs(v) < double('Infinity')), 0)"
        return f"({a} {_BIN[type(node.op)]} {b})"
    raise _Reject(type(node).__name__)


def _bool(node) -> str:
    """Render a node used as a truth value (numbers are true when non-zero)."""
    if isinstance(node, ast.BoolOp):
        op = " AND " if isinstance(node.op, ast.And) else " OR "
        return "(" + op.join(_bool(v) for v in node.values) + ")"
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Not):
        return f"(NOT {_bool(node.operand)})"
    if isinstance(node, ast.Compare):
        parts, left = [], node.left
        for op, right in zip(node.ops, node.comparators):
            parts.append(f"({_num(left)} {_CMP[type(op)]} {_num(right)})")
            left = right
        return "(" + " AND ".join(parts) + ")"
    return f"({_num(node)} != 0)"


def condition_sql(text: str) -> str:
    """Spark SQL boolean, never NULL, for a condition that :func:`check_condition` accepts."""
    if check_condition(text) != "ok":
        raise ValueError(f"invalid condition: {text!r}")
    tree = ast.parse(text.strip(), mode="eval")
    nodes = list(ast.walk(tree))
    needed = [f"`{name}` IS NOT NULL" for name in sorted(_names(text))]
    needed += [f"{_num(n)} IS NOT NULL" for n in nodes if isinstance(n, ast.BinOp) and isinstance(n.op, (ast.Div, ast.Pow))]
    if any(isinstance(n, ast.Constant) and math.isinf(_value(n)) for n in nodes):
        needed += [f"NOT isnan({_num(n)})" for n in nodes if isinstance(n, ast.BinOp)]
    return "(" + " AND ".join([*needed, _bool(tree.body)]) + ")"
