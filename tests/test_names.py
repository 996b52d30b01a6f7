"""Similar names equal a comparison of every pair."""

import random

from cartwheel.operators.names import known_names, similar_names
from tests.conftest import rows


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def every_pair(names: dict[str, bool]) -> list[tuple]:
    ordered = sorted(names, key=str.encode)
    return sorted((a, b, names[a], names[b])
                  for i, a in enumerate(ordered) for b in ordered[i + 1:] if one_apart(a, b))


def test_random_names_of_few_letters(spark):
    letters, draw = ["a", "b", "é", "静", "😀", " "], random.Random(5)
    names = {"".join(draw.choices(letters, k=draw.randrange(6))): draw.random() < 0.5 for _ in range(300)}
    assert "" in names
    assert rows(similar_names(spark.createDataFrame(list(names.items()), "name string, stored boolean"))) == every_pair(names)


def test_stored_and_uploaded_names(spark):
    products = spark.createDataFrame([("Crème",), ("TEA",), ("tea",)], "name string")
    records = spark.createDataFrame([("creme",), ("Tea ",), ("eTa",), (None,), ("tea",)], "name string")
    assert rows(similar_names(known_names(products, records))) == [
        ("creme", "crème", False, True), ("tea", "tea ", True, False)]


def test_left_out_characters_are_not_broadcast(spark):
    names = spark.createDataFrame([("tea", True), ("teas", False)], "name string, stored boolean")
    similar = similar_names(names)
    assert rows(similar) == [("tea", "teas", True, False)]
    assert "Broadcast" not in similar._jdf.queryExecution().executedPlan().toString()
