"""Helpers for building Spark SQL expression strings."""


def let(body: str, **bindings: str) -> str:
    """Return SQL for `body` with each named binding evaluated once, in the order given.

    Spark would otherwise re-evaluate the expression at every reference, copying binary columns each
    time.
    """
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body
