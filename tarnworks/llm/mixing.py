"""Resample a corpus to target mixture weights, using probabilistic domain memberships.

Each document gets a sampling rate: its expected number of copies in the output. The rates solve a bounded
least-squares problem that matches the expected token count of every domain and source to its target, with each rate
between 0 and a maximum. The solver is projected gradient descent, with one Spark aggregation over all documents per step.

A document's gradient is the dot product of its memberships and one shared vector. Projection is lazy: updates are
accumulated, and a rate is that sum clipped to its bounds. The shared vector is therefore the only state, and no step
rewrites the documents. Its per-source entries are stored in a DataFrame, so the number of sources is unbounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tarnworks.llm.domains import DomainClassifier, add_domain_posteriors
from tarnworks.llm.tasks import array_literal, hash_to_unit_interval
from tarnworks.operators.joins import lookup_join
from tarnworks.session import create_small_dataframe
from tarnworks.storage import ScratchSpace, materialize


@dataclass(frozen=True)
class MixTargets:
    """Target mixture weights and solver settings.

    ``domains`` and ``sources`` hold relative weights; entries with no tokens are ignored. Unlisted domains have
    weight 0. If ``sources`` is empty, each source is weighted by its token count raised to ``source_exponent``,
    which balances large and small sources; an exponent of None disables that reweighting. The key ``None``
    covers all unlisted sources and the null source.
    ``size`` is the output token count as a multiple of the corpus's. ``evenness`` is the L2 regularization strength:
    it weighs the rates' deviation from a uniform rate against the squared residuals, so targets are soft constraints.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] = field(default_factory=dict)
    source_exponent: float | None = 0.5
    size: float = 1.0
    max_rate: float = 4.0
    evenness: float = 0.01
    tolerance: float = 1e-3
    max_steps: int = 100

    def __post_init__(self):
        weights = [*self.domains.values(), *self.sources.values()]
        if min(weights, default=0) < 0 or not 0 < self.size <= self.max_rate:
            raise ValueError("Use no negative weight, and a size from 0 to max_rate.")

    @property
    def by_size(self) -> bool:
        """Whether source weights are derived from token counts."""
        return not self.sources and self.source_exponent is not None

    def source_key(self, source: Column) -> Column:
        """Return the join key used to look up a source's target."""
        name = source.cast("string")
        return (
            name
            if self.by_size
            else when(name.isin([key for key in self.sources if key is not None]), name)
        )

    def bounded_rate(self, shift: Column) -> Column:
        """Return the base rate plus ``shift``, clipped to ``[0, max_rate]``."""
        return least(greatest(self.size + shift, lit(0.0)), lit(float(self.max_rate)))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. Each array has one entry per domain.

    ``sources`` holds the equivalent values per ``source_key``: ``shift``, ``target_tokens`` and ``expected_tokens``.
    """

    targets: MixTargets
    domains: Sequence[str]
    sources: DataFrame
    shifts: np.ndarray
    target_tokens: np.ndarray
    expected_tokens: np.ndarray

    def rate(self, source_shift: Column | None = None) -> Column:
        """Return the sampling rate for a row with ``source``, ``n_tokens`` and ``posteriors``; 0 if it has no tokens.

        If ``source_shift`` is omitted, it is looked up by source. Sources not seen during fitting get a shift of 0.
        """
        if source_shift is None:
            matches_source = col("source_key").eqNullSafe(
                self.targets.source_key(col("source").outer())
            )
            source_shift = (
                self.sources.filter(matches_source).select(F.max("shift")).scalar()
            )
        shift = coalesce(source_shift, lit(0.0)) + _dot("posteriors", self.shifts)
        return when(col("n_tokens") > 0, self.targets.bounded_rate(shift)).otherwise(
            0.0
        )

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Add a ``rate`` column, using a join that tolerates skew when one source holds most rows."""
        keyed = df.withColumn("source_key", self.targets.source_key(col("source")))
        with_shifts = _join_sources(keyed, self.sources.select("source_key", "shift"))
        return with_shifts.withColumn("rate", self.rate(col("shift"))).drop(
            "source_key", "shift"
        )


def fit_mixture(
    memberships: DataFrame, domains: Sequence[str], targets: MixTargets
) -> Mixture:
    """Fit sampling rates to a materialized DataFrame of ``source``, ``n_tokens`` and ``posteriors``.

    Infeasible targets are approximated as closely as the rate bounds allow; compare the result's
    ``expected_tokens`` with its ``target_tokens``.
    """
    memberships = memberships.filter(col("n_tokens") > 0).withColumn(
        "source_key", targets.source_key(col("source"))
    )
    n_domains = len(domains)
    damping = 1 + targets.evenness
    shares, tokens, source_shift, source_grad = _numbered_columns(
        "share", n_domains
    ), *map(col, ("tokens", "shift", "gradient"))
    shares_sql = f"array({', '.join(f'share_{i}' for i in range(n_domains))})"
    global_aggs = [
        _sum_terms(_numbered_columns("expected", n_domains)),
        _sum_terms([tokens * source_shift * share for share in shares]),
        _sum_terms([source_grad * share for share in shares]),
        _sum_terms(
            [
                source_grad
                * (source_shift - source_grad / tokens / damping - col("settled"))
            ]
        )[0],
        # Small sources each start within tolerance, so sum the positive and the negative residuals across sources.
        _sum_terms([greatest(sign * source_grad, lit(0.0)) for sign in (1, -1)]),
    ]
    with ScratchSpace(memberships.sparkSession) as scratch:
        gram, domain_tokens, total_tokens = _domain_sums(memberships, n_domains)
        sources = scratch.store(
            _compute_source_stats(memberships, n_domains), "source-sizes"
        )
        sources, domain_targets = _compute_target_tokens(
            sources, domain_tokens, total_tokens, domains, targets
        )
        preconditioner, slack = _reduce_gram_matrix(
            sources, domain_targets, gram, total_tokens
        )
        sources = scratch.replace(
            sources.withColumns({"shift": lit(0.0), "settled": lit(0.0)}), "sources"
        )
        source_aggs = [
            *(first(name).alias(name) for name in sources.columns[1:]),
            *_expected_token_aggs(n_domains),
        ]

        shifts, iterate, momentum_steps = np.zeros(n_domains), np.zeros(n_domains), 0
        for _ in range(targets.max_steps):
            rate = targets.bounded_rate(source_shift + _dot("posteriors", shifts))
            sources = (
                _join_sources(memberships, sources)
                .withColumn("rate", rate)
                .groupBy("source_key")
                .agg(*source_aggs)
            )
            penalty_grad = (
                targets.evenness * tokens * (source_shift + _dot(shares_sql, shifts))
            )
            residual = (
                col("expected_tokens") - col("target_tokens") - _dot(shares_sql, slack)
            )
            evaluated, fitted_shifts = (
                scratch.replace(
                    sources.withColumn("gradient", residual + penalty_grad), "sources"
                ),
                shifts,
            )
            expected, cross_shifts, cross_grad, slope, residual_sums = map(
                np.array, evaluated.agg(*global_aggs).first()
            )
            domain_grad = (
                expected
                - domain_targets
                + slack
                + targets.evenness * (gram @ shifts + cross_shifts)
            )
            if (
                np.abs([*domain_grad, *residual_sums]).max() / damping
                <= targets.tolerance * targets.size * total_tokens
            ):
                break
            step = preconditioner @ (domain_grad - cross_grad) / damping
            source_iterate = (
                source_shift - source_grad / tokens / damping + _dot(shares_sql, step)
            )
            # Nesterov momentum with adaptive restart: reset it whenever the update is not a descent direction.
            prev_iterate, iterate = iterate, shifts - step
            momentum_steps = (
                momentum_steps + 1
                if domain_grad @ (iterate - prev_iterate) + slope + cross_grad @ step
                < 0
                else 1
            )
            momentum = (momentum_steps - 1) / (momentum_steps + 2)
            shifts = iterate + momentum * (iterate - prev_iterate)
            lookahead = source_iterate + momentum * (source_iterate - col("settled"))
            sources = evaluated.withColumns(
                {"shift": lookahead, "settled": source_iterate}
            )
        sources = materialize(
            evaluated.select("source_key", "shift", "target_tokens", "expected_tokens"),
            "mixture",
        )
    return Mixture(targets, domains, sources, fitted_shifts, domain_targets, expected)


def _numbered_columns(prefix: str, count: int) -> list[Column]:
    return [col(f"{prefix}_{i}") for i in range(count)]


def _posteriors(n_domains: int) -> list[Column]:
    return [col("posteriors")[i] for i in range(n_domains)]


def _double_array(values: Sequence[Column]) -> Column:
    return array(*values).cast("array<double>")


def _sum_terms(terms: Sequence[Column]) -> Column:
    return _double_array([coalesce(F.sum(term), lit(0.0)) for term in terms])


def _dot(array_sql: str, weights: np.ndarray) -> Column:
    """Return the dot product with a SQL array. A single expression is much faster to build than nested Columns."""
    literals = ", ".join(f"{weight!r}D" for weight in weights.tolist())
    products = f"zip_with({array_sql}, CAST(array({literals}) AS array<double>), (a, b) -> a * b)"
    return expr(f"aggregate({products}, 0D, (a, b) -> a + b)")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup_join(df, sources, ["source_key"], null_safe=True)


def _domain_sums(
    memberships: DataFrame, n_domains: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the token-weighted Gram matrix of the posteriors, the tokens per domain, and the total token count."""
    tokens = col("n_tokens").cast("double")
    posteriors = _posteriors(n_domains)
    terms = (
        [tokens * a * b for a in posteriors for b in posteriors],
        [tokens * a for a in posteriors],
        [tokens],
    )
    gram, domain_tokens, [total_tokens] = memberships.agg(
        *map(_sum_terms, terms)
    ).first()
    return (
        np.reshape(gram, (n_domains, n_domains)),
        np.array(domain_tokens),
        total_tokens,
    )


def _compute_source_stats(memberships: DataFrame, n_domains: int) -> DataFrame:
    """Return each source's total ``tokens`` and the share of them in each domain."""
    tokens = col("n_tokens").cast("double")
    shares = [
        (F.sum(tokens * p) / F.sum(tokens)).alias(f"share_{i}")
        for i, p in enumerate(_posteriors(n_domains))
    ]
    return memberships.groupBy("source_key").agg(F.sum(tokens).alias("tokens"), *shares)


def _expected_token_aggs(n_domains: int) -> list[Column]:
    tokens = col("rate") * col("n_tokens")
    domain_aggs = [
        F.sum(tokens * p).alias(f"expected_{i}")
        for i, p in enumerate(_posteriors(n_domains))
    ]
    return [F.sum(tokens).alias("expected_tokens"), *domain_aggs]


def _compute_target_tokens(
    sources: DataFrame,
    domain_tokens: np.ndarray,
    total_tokens: float,
    domains: Sequence[str],
    targets: MixTargets,
) -> tuple[DataFrame, np.ndarray]:
    """Return the sources with ``target_tokens`` added, and the target token count per domain."""
    if targets.by_size:
        sources = sources.withColumn("weight", col("tokens") ** targets.source_exponent)
    else:
        weight_rows = [
            (name, float(weight)) for name, weight in targets.sources.items()
        ]
        sources = _join_sources(
            sources,
            create_small_dataframe(
                sources.sparkSession, weight_rows, "source_key string, weight double"
            ),
        )
    [total_weight] = sources.agg(F.sum("weight")).first()
    source_target = (
        total_tokens * coalesce("weight", lit(0.0)) / total_weight
        if total_weight
        else col("tokens")
    )
    weights = np.array([targets.domains.get(name, 0.0) for name in domains]) * (
        domain_tokens > 0
    )
    domain_targets = (
        domain_tokens.sum() * weights / weights.sum()
        if weights.any()
        else domain_tokens
    )
    return (
        sources.withColumn("target_tokens", targets.size * source_target).drop(
            "weight"
        ),
        targets.size * domain_targets,
    )


def _reduce_gram_matrix(
    sources: DataFrame,
    domain_targets: np.ndarray,
    gram: np.ndarray,
    total_tokens: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the full membership Gram matrix to the domains. This is exact because sources are disjoint.

    Returns a preconditioner and a slack vector. The preconditioner is the pseudoinverse of the Schur complement; it
    scales residuals by group overlap, so a step size of 1 is safe for groups of any size. Where sources determine a
    domain's token count, their targets can conflict with the domain's. The slack is the amount subtracted from each
    domain's target in the least-squares solution.
    """
    n_domains = len(domain_targets)
    shares = _numbered_columns("share", len(domain_targets))
    products = [a * b for a in shares for b in shares]
    terms = (
        [col("tokens") * product for product in products],
        products,
        [col("target_tokens") * share for share in shares],
    )
    source_gram, unweighted_gram, implied_targets = map(
        np.array, sources.agg(*map(_sum_terms, terms)).first()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram - source_gram.reshape(n_domains, n_domains)
    )
    nonzero = eigenvalues > 1e-12 * total_tokens
    range_basis = eigenvectors[:, nonzero]
    null_basis = eigenvectors[:, ~nonzero]
    cost = (
        null_basis.T
        @ (np.eye(n_domains) + unweighted_gram.reshape(n_domains, n_domains))
        @ null_basis
    )
    return range_basis / eigenvalues[
        nonzero
    ] @ range_basis.T, null_basis @ np.linalg.solve(
        cost, null_basis.T @ (domain_targets - implied_targets)
    )


def _copies(seed: int) -> Column:
    """Stochastically round the rate to a copy count, using a deterministic hash of the document id and token count."""
    return floor(
        col("rate") + hash_to_unit_interval(lit(seed), "doc_id", "n_tokens")
    ).cast("int")


def _materialize_memberships(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    return materialize(
        add_domain_posteriors(docs.select("doc_id", "source", "text"), classifier).drop(
            "text"
        ),
        "members",
    )


def plan_mix(
    docs: DataFrame, classifier: DomainClassifier, targets: MixTargets, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``n_tokens``, domain ``memberships``, ``rate`` and ``copies``.

    Tokens are words. Null or empty texts get rate 0. Duplicate rows count as separate documents with the same rate
    and copies, null ids are sampled like any other, and extra columns are ignored. If no weighted domain or source has
    tokens, or the classifier has no domains, that dimension of the mixture keeps its original distribution.
    """
    memberships = _materialize_memberships(docs, classifier)
    rates = fit_mixture(memberships, classifier.domains, targets).with_rates(
        memberships
    )
    membership_map = map_from_arrays(
        array_literal(classifier.domains, "string"), "posteriors"
    ).alias("memberships")
    return rates.select(
        "doc_id",
        "source",
        "n_tokens",
        membership_map,
        "rate",
        _copies(seed).alias("copies"),
    )


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, targets: MixTargets, seed: int = 0
) -> DataFrame:
    """Emit each row, unchanged, as many times as ``plan_mix`` specifies.

    Texts are classified a second time so that they are shuffled only if the source table is too large to broadcast.
    """
    mixture = fit_mixture(
        _materialize_memberships(docs, classifier), classifier.domains, targets
    )
    classified = add_domain_posteriors(
        docs.select(struct("*").alias("row"), "doc_id", "source", "text"), classifier
    )
    with_rates = mixture.with_rates(classified)
    return with_rates.select(
        "row", explode(array_repeat(lit(0), _copies(seed)))
    ).select("row.*")
