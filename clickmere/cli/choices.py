"""Lookup of user-supplied names."""

from collections.abc import Mapping


def get_choice[Choice](choices: Mapping[str, Choice], name: str) -> Choice:
    """Return the choice for ``name``, or exit with a list of valid names if it is unknown."""
    if name not in choices:
        raise SystemExit(
            f"Unknown name {name!r}. Choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]
