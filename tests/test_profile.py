"""The shape of landed bodies, worked out by hand. All bodies are made up."""

from feed import T0, responses
from tierwise.operators.profile import profile_detail_schema, shape


def test_paths_and_types_at_any_depth():
    body = ' {"a": [1, 2.0, {"b": null}, []], "A": "x", "a": true, "n": -1e3, "big": 1' + "0" * 5000 + "} "
    assert shape(body) == {
        ("", "object"), (".a", "array"), (".a[]", "integer"), (".a[]", "number"), (".a[]", "object"), (".a[].b", "null"),
        (".a[]", "array"), (".A", "string"), (".a", "boolean"), (".n", "number"), (".big", "integer")}
    assert shape("[]") == {("", "array")} and shape('"integer"') == {("", "string")} and shape("null") == {("", "null")}


def test_anything_but_one_json_value_is_invalid():
    for body in (None, "", "  ", "{} {}", '{"a": NaN}', "{'a': 1}", '{"a": 1', "01", " 1", "[" * 100_000, "<html>"):
        assert shape(body) == {("", "invalid")}


def test_each_response_counts_once(spark):
    landed = responses(spark, ['{"a": [1, 1]}', '{"a": 1}', '{"a": [2]}', (500, "[]"), "oops"])
    got = {tuple(r) for r in profile_detail_schema(landed.unionAll(landed)).collect()}
    at = T0.replace(tzinfo=None)
    assert got == {(p, t, n, at, at) for p, t, n in [
        ("", "object", 3), (".a", "array", 2), (".a[]", "integer", 2), (".a", "integer", 1), ("", "invalid", 1)]}
    assert profile_detail_schema(landed.limit(0)).isEmpty()
