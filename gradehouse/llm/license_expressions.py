"""Parse SPDX expressions such as ``MIT OR (Apache-2.0 AND GPL-2.0-only WITH Linux-syscall-note)``.

Expressions are converted to postfix with the shunting-yard algorithm. Operator precedence is
``WITH``, then ``AND``, then ``OR``. Nothing is recursive, so nesting depth is unlimited.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from gradehouse.llm.license_catalogue import (
    LINKING_EXCEPTIONS,
    Obligation,
    License,
    get_license,
)

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?|/(?=[A-Za-z0-9]))"
)


class MalformedExpression(ValueError):
    """An operand or parenthesis is missing, or ``WITH`` is not between a licence and an exception."""


@dataclass(frozen=True)
class Expression:
    """A parsed expression: normalised text plus licences, exceptions and operators in postfix."""

    text: str
    postfix: tuple[License | str, ...]

    @property
    def licenses(self) -> list[License]:
        return [item for item in self.postfix if isinstance(item, License)]

    def duties(self, forbidden: Obligation = Obligation(0)) -> Obligation:
        """Evaluate the expression's obligations.

        Each ``OR`` takes its least restrictive operand, preferring one that is not ``forbidden``.
        """
        stack: list[Obligation] = []
        for item in self.postfix:
            if isinstance(item, License):
                stack.append(item.duties)
            elif item == "AND":
                stack.append(stack.pop() | stack.pop())
            elif item == "OR":
                operands = stack.pop(), stack.pop()
                stack.append(
                    min(
                        operands,
                        key=lambda operand: (bool(operand & forbidden), operand),
                    )
                )
            elif item == "WITH":
                stack.append(~stack.pop() & stack.pop())
            else:
                stack.append(
                    Obligation.COPYLEFT
                    if item.lower() in LINKING_EXCEPTIONS
                    else Obligation(0)
                )
        return stack.pop()


def parse(text: str) -> Expression:
    """Parse the expression at the start of ``text``, ignoring trailing text even on the same line.

    Operators are case-insensitive, and ``/`` is accepted as legacy syntax for ``OR``.
    """
    output: list[License | str] = []
    operator_stack: list[str] = []
    tokens: list[str] = []
    pos, depth, expects_operand = 0, 0, True
    while match := _TOKEN_PATTERN.match(text, pos):
        token, pos = match[1], match.end()
        operator = "OR" if token == "/" else token.upper()
        if expects_operand == (operator in _PRECEDENCE or token == ")"):
            break
        follows_with = tokens[-1:] == ["WITH"]
        if operator in _PRECEDENCE:
            if operator == "WITH" and (tokens[-1] == ")" or tokens[-2:-1] == ["WITH"]):
                raise MalformedExpression("WITH must follow a single licence")
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[operator]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token := operator)
        elif token == "(":
            if follows_with:
                break
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            if not depth:
                break
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif follows_with:
            output.append(token := LINKING_EXCEPTIONS.get(token.lower(), token))
        else:
            output.append(license_ := get_license(token))
            token = license_.identifier
        tokens.append(token)
        expects_operand = token == "(" or token in _PRECEDENCE
    if expects_operand or depth:
        raise MalformedExpression("An operand or a closing bracket is missing")
    normalized = " ".join(tokens).replace("( ", "(").replace(" )", ")")
    return Expression(normalized, (*output, *reversed(operator_stack)))
