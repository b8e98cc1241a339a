"""What each of several text filters removes, in every order of applying them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SELECT = {"pass": (1, 0), "fail": (0, 1), "all": (1, 1)}  # cells taken along a filter's axis
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each rule: A under 200 words, B fewer than half of
    the words different, C over 3% capitals, D a sign of markup or code. A
    null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WHITE), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def with_repeated(docs: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with their text replaced by ``name``: whether a row with a
    smaller id has the same text. A null id is not compared.

    Only digests are shuffled. Their smallest ids are found within tasks
    first, and adaptive execution splits a text with very many copies.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(id_col).alias("id"),
                       F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return rows.join(first, "digest", "left").select("row.*", F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias(name))


def filter_audit(facts: DataFrame, filters: list[str], part: str = "part", good: str = "good", toxic: str = "toxic") -> DataFrame:
    """One row per part, order of the filters and step.

    ``facts`` has one row per document: its part, whether it fails each
    filter, and whether it is good or toxic. A step applies one filter to what
    the steps before it left. ``removed`` counts the documents it removes,
    ``good_lost`` and ``toxic_lost`` those of them that are good or toxic,
    ``redundant`` those that fail it but went earlier, ``unique_fails`` those
    that fail no other filter, ``kept`` what is left, and ``shapley`` the
    filter's removals summed over all orders.

    Documents are counted by their failures within tasks first. Each part's
    counts then form a tensor with one axis per filter, of which a
    contraction sums the cells that each step is about. Nulls count as false,
    a null part is the empty one, and an empty table has no rows.
    """
    size = len(filters)
    fails = [F.coalesce(F.col(f), F.lit(False)).cast("int") for f in filters]
    cell = sum((f * 2 ** (size - 1 - k) for k, f in enumerate(fails)), F.lit(0))
    count_where = lambda c: F.count_if(F.coalesce(F.col(c), F.lit(False)))
    counts = (facts.groupBy(F.coalesce(part, F.lit("")).alias("part"), cell.alias("cell"))
              .agg(F.count(F.lit(1)).alias("n"), count_where(good).alias("good"), count_where(toxic).alias("toxic")))
    # A row per part, with at most one entry per cell.
    tensors = counts.groupBy("part").agg(F.collect_list(F.struct("cell", "n", "good", "toxic")).alias("cells"))
    orders = list(permutations(range(size)))

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, cells in zip(batch["part"], batch["cells"]):
                tensor = np.zeros((3, 2 ** size), np.int64)
                for c in cells:
                    tensor[:, c["cell"]] = c["n"], c["good"], c["toxic"]
                yield steps(tensor.reshape(3, *[2] * size), orders, filters).assign(part=name)

    columns = ", ".join(["part string", "filter_order string", "step int", *[f"{c} long" for c in COUNTS]])
    return tensors.mapInPandas(contract, columns)


def steps(tensor: np.ndarray, orders: list[tuple[int, ...]], filters: list[str]) -> pd.DataFrame:
    """All steps of all orders. ``tensor`` holds all, good and toxic documents
    by pass (0) or fail (1) along each filter's axis."""
    size = len(filters)
    at = [(order, k) for order in orders for k in range(size)]

    def total(choice) -> np.ndarray:
        """Documents of each kind in the cells chosen for each step."""
        chosen = np.array([[SELECT[choice(order.index(axis), k)] for axis in range(size)] for order, k in at])
        operands = [x for axis in range(size) for x in (chosen[:, axis], [size + 1, axis])]
        return np.einsum(tensor, [size, *range(size)], *operands, [size, size + 1])

    removed, good, toxic = total(lambda place, k: "pass" if place < k else "fail" if place == k else "all")
    failing = total(lambda place, k: "fail" if place == k else "all")[0]
    out = pd.DataFrame({
        "filter_order": ["".join(filters[f] for f in order) for order, _ in at], "step": [k + 1 for _, k in at],
        "kept": total(lambda place, k: "pass" if place <= k else "all")[0], "removed": removed, "redundant": failing - removed,
        "unique_fails": total(lambda place, k: "fail" if place == k else "pass")[0], "good_lost": good, "toxic_lost": toxic})
    return out.assign(shapley=out["removed"].groupby([order[k] for order, k in at]).transform("sum"))
