"""Sampling of documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting rakes the token counts of all combinations until each of the three marginals has
its target shares; the ratio of fitted to counted tokens is each combination's weight, and documents are kept with
probabilities in proportion to it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlapse.llm.shards import saved

OTHER = "other"  # names the target that values without one of their own share
FLATTEN = 0.7  # default targets are counted shares to this power
TOPICS = {"table": r" \| ", "legal": r"(?i)licen[sc]|copyright", "contact": r"@[\w.]+\w"}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in the text, or ``general``."""
    return F.coalesce(*(F.when(text.rlike(pattern), name) for name, pattern in topics.items()), F.lit("general"))


def rake(
    tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], keep: float, rounds: int = 500, close: float = 1e-9,
) -> np.ndarray:
    """Scale the counts of combinations so that their shares in each marginal are the ``targets``.

    ``groups`` has, for each marginal, the place of every combination's value in that marginal's targets. Targets of
    values without any tokens are spread over the others. No share exceeds what its tokens can fill in a sample of the
    part ``keep`` of all tokens; where that binds, the marginals come as close as the rounds bring them.
    """
    counted = tokens / tokens.sum()
    fitted = counted
    for _ in range(rounds):
        before = fitted
        for group, target in zip(groups, targets):
            margin = np.bincount(group, fitted, len(target))
            wanted = np.where(margin > 0, target, 0)
            wanted = wanted / wanted.sum()
            fitted = fitted * np.divide(wanted, margin, out=np.zeros_like(margin), where=margin > 0)[group]
        fitted = np.minimum(fitted, counted / keep)
        if np.abs(fitted - before).sum() < close:
            break
    return fitted


def mix(
    docs: DataFrame, columns: dict[str, Column], targets: dict[str, dict[str, float]] | None = None,
    key: str = "doc_id", text: str = "text", keep: float = 0.6, seed: int = 0,
) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns, and _tokens (words), _weight and _probability.

    ``columns`` names the marginals and says how to compute them; a null is a value like others. ``targets`` may give
    the wanted shares of a marginal, where values not named share the target ``other``; without, every value has its
    counted share as target, flattened so that large values lose and small ones gain. About the part ``keep`` of the
    tokens stays, or less if the targets ask for more than there is. A document's fate depends on its key and ``seed``;
    repeated rows share it. Rows without words have weight in no marginal and are dropped. An empty table gives no rows.
    The combinations that occur, not the documents, are raked in the driver's memory.
    """
    targets = targets or {}
    tokens = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")
    names = {name: f"_{name}_group" for name in columns}
    grouped = {names[name]: F.coalesce(column.cast("string"), F.lit("")) for name, column in columns.items()}
    counted = docs.select(tokens.alias("_tokens"), *(c.alias(n) for n, c in grouped.items())).where("_tokens > 0")
    counted = saved(counted.groupBy(*names.values()).agg(F.sum("_tokens").alias("_tokens")))

    cells = counted.toArrow()
    if not cells.num_rows:
        return docs.limit(0).select("*", tokens.alias("_tokens"), F.lit(0.0).alias("_weight"), F.lit(0.0).alias("_probability"))
    table = cells["_tokens"].to_numpy().astype(np.float64)
    groups, wanted = [], []
    for name, group in names.items():
        values = cells[group].combine_chunks().dictionary_encode()
        place = values.indices.to_numpy()
        if name in targets:
            named = {value: n for n, value in enumerate(v for v in targets[name] if v != OTHER)}
            place = np.array([named.get(value, len(named)) for value in values.dictionary.to_pylist()])[place]
            wanted.append(np.array([targets[name][value] for value in named] + [targets[name].get(OTHER, 0.0)]))
        else:
            wanted.append((np.bincount(place, table) / table.sum()) ** FLATTEN)
        groups.append(place)
    weights = rake(table, groups, wanted, keep) / (table / table.sum())
    weighted = docs.sparkSession.createDataFrame(cells.drop_columns("_tokens").append_column(
        "_weight", pa.array(weights)).append_column("_probability", pa.array(np.minimum(1.0, keep * weights))))
    rows = docs.withColumns({"_tokens": tokens, **grouped}).where("_tokens > 0").join(weighted, list(names.values()))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(chance < F.col("_probability")).select(*docs.columns, "_tokens", "_weight", "_probability")


def marginals() -> dict[str, Column]:
    """Source, language and topic of documents."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col("text"))}


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents sampled for a flatter mix of sources, languages and topics, with their weights."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = mix(docs, marginals())
    return found.select(
        "doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"), F.col("_tokens").alias("n_tokens"),
        F.col("_weight").alias("weight"), F.col("_probability").alias("probability"))
