"""Sample a corpus to match target token distributions across several dimensions at once.

Token counts are summed per cell (combination of categories). Iterative proportional fitting (Deming and Stephan,
1940) rakes that table to the target marginals, and each document is sampled at the fitted rate of its cell.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import quote_identifier
from lakeferry.llm.frames import collection_literal, unused_column_names, text_or_empty
from lakeferry.operators.joins import MAX_BROADCAST_BYTES
from lakeferry.operators.lineage import (
    materialize_and_measure,
    materialize_step,
    release,
)
from lakeferry.session import create_local_dataframe

# Cell totals up to this size are raked on the driver, where sweeps need no Spark jobs. Larger ones stay distributed.
MAX_COLLECTED_BYTES = 16 * 2**20

# Catch-all category for nulls and for values not listed in a fixed-weight target.
OTHER = None

# Substrings that identify a document's topic. The first matching topic is used.
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright"),
    "code": (" = ", "</"),
    "contact": ("@", "://"),
    "tables": (" | ",),
}

_Category = str | None
_Cell = tuple[_Category, ...]
_FITTED_CELL_SCHEMA = (
    "cell array<string>, tokens double, wanted array<double>, rate double"
)
_CELL_BYTES_SQL = "48 + 24 * size(cell) + octet_length(array_join(cell, ''))"
_CATEGORY_BYTES_SQL = "72 + octet_length(array_join(category, ''))"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tempered:
    """Temperature sampling target, with shares proportional to each category's token count raised to `exponent`.

    An exponent of 1 preserves the corpus distribution and 0 makes it uniform. Every value, including null, is
    its own category.
    """

    exponent: float


_Target = Mapping[_Category, float] | Tempered


@dataclass(frozen=True)
class Mixture:
    """Sampling rates fitted to `targets`.

    `cells` has one row per combination of categories: the `cell` key, its `tokens`, the target token count of each
    of its categories (`wanted`), and its sampling `rate`. The properties collect results to the driver for
    inspection and are not used for sampling.
    """

    targets: Mapping[str, _Target]
    cells: DataFrame

    def marginals(self) -> DataFrame:
        """Return the target (`wanted`) and `expected` token counts per `dimension` and `category`."""
        exploded = self.cells.select(
            "*", F.posexplode("cell").alias("axis", "category")
        )
        dimension = collection_literal(list(self.targets), "array<string>")[
            F.col("axis")
        ]
        return exploded.groupBy(dimension.alias("dimension"), "category").agg(
            F.expr("max(wanted[axis]) AS wanted"),
            F.expr("sum(tokens * rate) AS expected"),
        )

    @cached_property
    def rates(self) -> Mapping[_Cell, float]:
        return {
            tuple(cell): rate
            for cell, rate in self.cells.select("cell", "rate").collect()
        }

    @cached_property
    def wanted(self) -> Mapping[str, Mapping[_Category, float]]:
        return self._by_category("wanted")

    @cached_property
    def expected(self) -> Mapping[str, Mapping[_Category, float]]:
        return self._by_category("expected")

    def _by_category(self, column: str) -> dict[str, dict[_Category, float]]:
        rows = self.marginals().dropna(subset=column).collect()
        return {
            name: {row.category: row[column] for row in rows if row.dimension == name}
            for name in self.targets
        }


def word_count() -> Column:
    """Count the whitespace-separated words in `text`, a common proxy for token count before tokenization."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")


def keyword_topic(
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS, default: str = "general"
) -> Column:
    """Return the first topic with a keyword in `text`, or `default`. Intended for corpora without a topic column."""
    matches = (
        F.when(reduce(or_, map(F.col("text").contains, words)), topic)
        for topic, words in keywords.items()
    )
    return F.coalesce(*matches, F.lit(default))


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, _Target],
    tokens: Column,
    budget_share: float,
    tolerance: float = 1e-9,
    max_sweeps: int = 500,
) -> Mixture:
    """Fit sampling rates that retain `budget_share` of the `tokens` and match each column's distribution in `targets`.

    A target is either `Tempered` or a mapping from column values (as strings) to weights. In a mapping, null and
    unlisted values share the weight of `OTHER`, which defaults to zero. Weights are normalized over the categories
    that have tokens. Null or negative token counts are treated as zero.

    Sampling is without replacement, so rates are capped at 1: a category too small to meet its target is kept in
    full, and `expected` shows the shortfall. There is no limit on the number of categories: cell totals are
    collected to the driver only if their measured size is small, and the rates are the same either way, up to rounding.
    """
    if not 0 <= budget_share <= 1:
        raise ValueError("The budget must be a share between 0 and 1")
    axis_targets = list(targets.values())
    if any(
        weight < 0
        for target in axis_targets
        if not isinstance(target, Tempered)
        for weight in target.values()
    ):
        raise ValueError("Target weights cannot be negative")
    token_sum = F.sum(F.greatest(tokens, F.lit(0))).cast("double")
    totals = docs.groupBy(_cell_key(targets).alias("cell")).agg(
        token_sum.alias("tokens")
    )
    totals, size_bytes = materialize_and_measure(
        totals, f"coalesce(sum({_CELL_BYTES_SQL}), 0)"
    )
    rake = _rake_in_memory if size_bytes <= MAX_COLLECTED_BYTES else _rake_distributed
    mixture = Mixture(
        dict(targets),
        rake(totals, axis_targets, float(budget_share), tolerance, max_sweeps),
    )
    release(totals)

    unmet = (
        mixture.marginals()
        .withColumn("gap", F.expr("abs(expected - wanted)"))
        .filter("gap > wanted / 100")
    )
    for column, count, worst in (
        unmet.groupBy("dimension")
        .agg(F.count("*"), F.max_by("category", "gap"))
        .collect()
    ):
        _log.warning(
            "The corpus cannot meet %d of the targets of %s; the widest gap is for %r",
            count,
            column,
            worst,
        )
    return mixture


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Sample documents at the mixture's rates, adding each document's sampling `probability`.

    Sampling uses a hash of `seed`, `doc_id` and `text`, any of which may be null, so it is deterministic and
    duplicate rows are kept or dropped together. Documents in cells unseen during fitting are dropped. Empty input
    gives empty output. Documents are shuffled only if the rates table is too large to broadcast. An existing
    `probability` column is replaced.
    """
    cell_col, rate_col, rand_col = unused_column_names(docs, "cell", "rate", "draw")
    rates = _materialize_for_join(
        mixture.cells.select("cell", "rate"), _CELL_BYTES_SQL
    ).toDF(cell_col, rate_col)
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"mix-{seed}"), "doc_id", "text"), 11
    ) / float(2**53)
    joined = docs.withColumn(rand_col, uniform_hash).join(
        rates, _cell_key(mixture.targets) == F.col(cell_col)
    )
    return (
        joined.filter(F.col(rand_col) < F.col(rate_col))
        .withColumn("probability", F.col(rate_col))
        .drop(cell_col, rate_col, rand_col)
    )


def _cell_key(targets: Mapping[str, _Target]) -> Column:
    """Return an array with the document's category in each dimension."""
    return F.array(
        *(_resolve_category(column, target) for column, target in targets.items())
    ).cast("array<string>")


def _resolve_category(column: str, target: _Target) -> Column:
    value = F.col(quote_identifier(column)).cast("string")
    if isinstance(target, Tempered):
        return value
    known_categories = {name: name for name in target if name is not OTHER}
    return F.try_element_at(
        collection_literal(known_categories, "map<string, string>"), value
    )


def _materialize_for_join(df: DataFrame, row_bytes_sql: str) -> DataFrame:
    """Materialize `df` and choose a join hint from its measured size, since Spark's estimate uses compressed bytes."""
    table, size_bytes = materialize_and_measure(
        df, f"coalesce(sum({row_bytes_sql}), 0)"
    )
    return (
        F.broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table.hint("merge")
    )


def _marginal_totals(
    cell_tokens: Mapping[_Cell, float], axis: int
) -> dict[_Category, float]:
    totals = defaultdict(float)
    for cell, n_tokens in cell_tokens.items():
        totals[cell[axis]] += n_tokens
    return dict(totals)


def _compute_target_tokens(
    marginals: Mapping[_Category, float], target: _Target, budget: float
) -> dict[_Category, float]:
    weights = {
        category: (
            n_tokens**target.exponent
            if isinstance(target, Tempered)
            else target.get(category, 0)
        )
        for category, n_tokens in marginals.items()
        if n_tokens
    }
    total_weight = sum(weights.values())
    return {
        category: weight and budget * weight / total_weight
        for category, weight in weights.items()
    }


def _rake_in_memory(
    totals: DataFrame,
    targets: Sequence[_Target],
    budget_share: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Scale the rates to each marginal in turn on the driver, capped at 1, until convergence or `max_sweeps`."""
    cell_tokens = dict(
        sorted(
            ((tuple(cell), n_tokens) for cell, n_tokens in totals.collect()), key=repr
        )
    )
    budget = budget_share * sum(cell_tokens.values())
    codes, target_tokens = [], []
    for axis, target in enumerate(targets):
        marginals = _marginal_totals(cell_tokens, axis)
        category_codes, category_targets = {
            category: i for i, category in enumerate(marginals)
        }, _compute_target_tokens(marginals, target, budget)
        codes.append(
            np.array([category_codes[cell[axis]] for cell in cell_tokens], int)
        )
        target_tokens.append([category_targets.get(cell[axis]) for cell in cell_tokens])

    tokens = np.array(list(cell_tokens.values()))
    target_matrix = np.array(target_tokens, float)
    rates = np.full(len(cell_tokens), budget_share)
    for _ in range(max_sweeps):
        previous_rates = rates
        for axis_codes, target_totals in zip(codes, target_matrix):
            current = np.bincount(axis_codes, tokens * rates)[axis_codes]
            rates = np.minimum(
                1.0,
                rates
                * np.divide(
                    target_totals, current, out=np.ones_like(rates), where=current > 0
                ),
            )
        if np.all(np.abs(rates - previous_rates) <= tolerance):
            break
    rows = (
        (cell, cell_tokens[cell], cell_targets, rate)
        for cell, rate, *cell_targets in zip(
            cell_tokens, rates.tolist(), *target_tokens
        )
    )
    return create_local_dataframe(totals.sparkSession, rows, _FITTED_CELL_SCHEMA)


def _rake_distributed(
    totals: DataFrame,
    targets: Sequence[_Target],
    budget_share: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Run the sweeps of `_rake_in_memory` in Spark, each with one aggregation and one join per dimension.

    Only the final table stays materialized.
    """
    cells = materialize_step(partial(_initial_cells, totals, targets, budget_share))
    for _ in range(max_sweeps):
        for axis in range(len(targets)):
            previous = cells
            cells = materialize_step(partial(_scale_to_marginal, cells, axis))
            release(previous)
        if cells.filter(F.expr("abs(rate - before)") > tolerance).isEmpty():
            break
    return cells.drop("before")


def _initial_cells(
    totals: DataFrame, targets: Sequence[_Target], budget_share: float
) -> DataFrame:
    """Initialize each cell with a uniform rate and the target token counts (`wanted`) of its categories."""
    cells = totals
    target_cols = [f"wanted_{axis}" for axis in range(len(targets))]
    for axis, target in enumerate(targets):
        marginals = (
            _with_category(totals, axis)
            .groupBy("category")
            .agg(F.sum("tokens").alias("amount"))
        )
        weights, (total_tokens, total_weight) = materialize_and_measure(
            marginals.filter("amount > 0").withColumn("weight", _target_weight(target)),
            "array(coalesce(sum(amount), 0), coalesce(sum(weight), 0))",
        )
        target_tokens = (
            budget_share * total_tokens * F.col("weight") / (total_weight or 1)
        )
        category_targets = _materialize_for_join(
            weights.select("category", target_tokens.alias(target_cols[axis])),
            _CATEGORY_BYTES_SQL,
        )
        cells = _with_category(cells, axis).join(category_targets, "category", "left")
    target_tokens = F.array(*target_cols).cast("array<double>")
    rate = F.lit(budget_share)
    return cells.select(
        "cell",
        "tokens",
        target_tokens.alias("wanted"),
        rate.alias("rate"),
        rate.alias("before"),
    )


def _target_weight(target: _Target) -> Column:
    if isinstance(target, Tempered):
        return F.pow("amount", float(target.exponent))
    weights = {
        name: float(weight) for name, weight in target.items() if name is not OTHER
    }
    category_weight = F.try_element_at(
        collection_literal(weights, "map<string, double>"), F.col("category")[0]
    )
    return F.coalesce(category_weight, F.lit(float(target.get(OTHER, 0))))


def _scale_to_marginal(cells: DataFrame, axis: int) -> DataFrame:
    """Scale the rates to match one marginal. The `before` column holds the rate at the start of the sweep."""
    keyed = _with_category(cells, axis)
    factor = F.expr(
        f"coalesce(try_divide(max(wanted[{axis}]), sum(tokens * rate)), 1) AS factor"
    )
    factors = _materialize_for_join(
        keyed.groupBy("category").agg(factor), _CATEGORY_BYTES_SQL
    )
    return keyed.join(factors, "category").selectExpr(
        "cell",
        "tokens",
        "wanted",
        "least(rate * factor, 1) AS rate",
        "before" if axis else "rate AS before",
    )


def _with_category(cells: DataFrame, axis: int) -> DataFrame:
    """Add one dimension's `category` as a single-element array, which makes it a null-safe join key."""
    return cells.withColumn("category", F.slice("cell", axis + 1, 1))
