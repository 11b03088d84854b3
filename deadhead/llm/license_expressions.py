"""Parse and evaluate SPDX license expressions: identifiers combined with WITH, AND, OR and parentheses."""

import re
from collections.abc import Callable, Collection, Sequence

_PRECEDENCE = {"with": 3, "and": 2, "or": 1}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")


def parse_expression(
    text: str, start: int = 0, is_prose: Callable[[str], object] = lambda _: False
) -> list[str]:
    """Parse the expression at ``start`` into lowercase postfix tokens using the shunting-yard algorithm.

    Parsing stops when no token can extend the expression, such as at the end of a line or comment. Returns an empty
    list if the expression is incomplete or WITH is not between a license and an exception. A word matching
    ``is_prose`` cannot start an expression or follow a lowercase operator; that operator is treated as prose too.
    """
    output, operator_stack = [], []
    expect_operand = True
    after_license = False
    depth = 0
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1].lower(), match.end()
        prose_candidate = (
            _TOKEN_PATTERN.match(text, start)
            if match[1] in _PRECEDENCE
            else None if output else match
        )
        if prose_candidate and is_prose(prose_candidate[1].lower()):
            break
        if expect_operand and token == "(" and operator_stack[-1:] != ["with"]:
            operator_stack.append(token)
            depth += 1
        elif expect_operand and token not in ("(", ")", *_PRECEDENCE):
            output.append(token)
            expect_operand = False
            after_license = operator_stack[-1:] != ["with"]
        elif not expect_operand and token in _PRECEDENCE:
            if token == "with" and not after_license:
                return []
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            after_license, depth = False, depth - 1
        else:
            break
    return [] if expect_operand or depth else output + operator_stack[::-1]


def licenses_in(postfix: Sequence[str]) -> set[str]:
    """Return the license identifiers in an expression, excluding WITH exceptions."""
    token_pairs = zip(postfix, [*postfix[1:], None])
    return {
        token
        for token, next_token in token_pairs
        if token not in _PRECEDENCE and next_token != "with"
    }


def is_permitted(postfix: Sequence[str], allowed: Collection[str]) -> bool:
    """Return whether an expression can be satisfied by the ``allowed`` licenses.

    An exception only adds permissions, so ``x WITH y`` is satisfied if either ``x`` or ``"x with y"`` is allowed.
    """
    stack = []
    for index, token in enumerate(postfix):
        if token not in _PRECEDENCE:
            stack.append(token in allowed)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(
                left or f"{postfix[index - 2]} with {postfix[index - 1]}" in allowed
            )
        else:
            stack.append(left and right if token == "and" else left or right)
    return stack.pop()
