"""Tests for directory listing through the Hadoop FileSystem API."""

from freshet.sources.locations import Location


def test_lists_entries_at_requested_depth(spark, tmp_path):
    root = tmp_path / "a, b [é]*%20"
    for path in ("top/_SUCCESS", "top/day=1/bucket=0/part", "top/day=2/x, y"):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).touch()
    (root / "empty").mkdir()
    location = Location(spark, root)
    assert sorted(location.names()) == ["empty", "top"]
    assert sorted(location.names("top")) == ["_SUCCESS", "day=1", "day=2"]
    assert sorted(location.names("top", 2)) == ["day=1/bucket=0", "day=2/x, y"]
    assert location.names("empty", 2) == location.names("absent") == []
