"""Suggested titles for misspelt products, against a plain edit distance."""

from __future__ import annotations

import pytest

from tallyframe.operators import sales
from tallyframe.queries.sales import sales_title_repair

LINES = "dataset string, sale_id long, sale_date string, product string, quantity int"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(sold: dict[str, list[int | None]], titles: set[str]) -> set[tuple]:
    out = set()
    for product, quantities in sold.items():
        best = min(((distance(product, t), t) for t in titles), default=(None, None))
        out.add((product, best[1], best[0], len(quantities), sum(q or 0 for q in quantities)))
    return out


@pytest.mark.parametrize("block", [500, 2])
def test_nearest_title(spark, monkeypatch, block):
    monkeypatch.setattr(sales, "TITLE_BLOCK", block)
    titles = ["Rice", "Ride", "Café au lait", "Tea ", "Tea ", "茶", "\U0001f375", "", None]
    sold = {"Rixe": [1, None], "rice": [2], "Cafe au lait": [None], "Tea": [-3, 3, 5], "緑茶": [1], "\U0001f376": [1], "something else": [7]}
    rows = [("a", k, None, p, q) for p, quantities in sold.items() for k, q in enumerate(quantities)]
    rows += [("a", 1, None, None, 4), ("b", 1, None, "Rice", 4)]
    catalogue = spark.createDataFrame([(t, 1) for t in titles], "title string, price int")
    found = sales.title_repairs(spark.createDataFrame(rows, LINES), catalogue)
    assert {tuple(r) for r in found.collect()} == nearest(sold, {t for t in titles if t is not None})


def test_without_titles_or_lines(spark):
    lines = spark.createDataFrame([("a", 1, None, "Rice", 2)], LINES)
    none = spark.createDataFrame([(None, 1)], "title string, price int")
    assert [tuple(r) for r in sales.title_repairs(lines, none).collect()] == [("Rice", None, None, 1, 2)]
    assert sales.title_repairs(lines.limit(0), none).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_over_the_tables(spark, request, tables):
    root = request.getfixturevalue(tables)
    titles = {r.title for r in spark.read.parquet(f"{root}/catalogue.parquet").select("title").distinct().collect()}
    sold: dict[str, list[int | None]] = {}
    for r in spark.read.parquet(f"{root}/purchases.parquet").select("product", "quantity").collect():
        if r.product is not None and r.product not in titles:
            sold.setdefault(r.product, []).append(r.quantity)
    assert sold and {tuple(r) for r in sales_title_repair(spark, root).collect()} == nearest(sold, titles - {None})
