"""Fault injection: fail a job after a table's data is written but before it is committed."""

import itertools
from contextlib import contextmanager

import pytest

from freshet.sources.locations import Location


@contextmanager
def stopped_at_commit(number: int, table: str = ""):
    """Fail the ``number``-th commit (to ``table``, if given) and assert that the job raises."""
    original_create_text = Location.create_text
    commit_counter = itertools.count(1)

    def create_text_or_fail(location: Location, name: str, content: str) -> None:
        if (
            location.uri.endswith(f"{table}/_commits")
            and next(commit_counter) == number
        ):
            raise RuntimeError("stopped by the test")
        original_create_text(location, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Location, "create_text", create_text_or_fail)
        yield
