"""Tests for the domain classifier and for fitting sampling rates to mixture targets."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tarnworks.llm.domains import (
    DomainClassifier,
    train_domain_classifier,
    add_domain_posteriors,
)
from tarnworks.llm.mixing import MixTargets, fit_mixture, mix_documents, plan_mix
from tarnworks.llm.queries import TRAINING_MIX, mixing_rates
from tests.comparing import assert_rows
from tests.llm.made_up import LONG_TEXT, generate_prose

MEMBERS_SCHEMA = "source string, n_tokens bigint, posteriors array<double>"
KEYWORD_CLASSIFIER = DomainClassifier(
    ["cats", "dogs"], ["meow", "woof"], np.array([[9.0, 0], [0, 9], [0, 0]])
)


def test_classifier_predicts_domain_of_unlabelled_documents(frame, texts):
    domains = ["cooking", "sailing", "law"]
    docs = texts(
        *(generate_prose(n, 60, common=f"a ni {domains[n % 3]}") for n in range(150)),
        None,
    )
    labels = [
        *((n, domains[n % 3]) for n in range(90)),
        (0, domains[0]),
        (150, "law"),
        (None, "x"),
        (1, None),
    ]
    classifier = train_domain_classifier(
        docs, frame("doc_id bigint, domain string", *labels), rows_per_domain=20
    )
    assert classifier.domains == sorted(domains)
    for row in add_domain_posteriors(
        docs.filter("doc_id BETWEEN 90 AND 149"), classifier
    ).collect():
        assert classifier.domains[np.argmax(row.posteriors)] == domains[row.doc_id % 3]
        assert (sum(row.posteriors), row.n_tokens) == (pytest.approx(1), 60)


def test_rates_match_per_document_projected_gradient_descent(frame):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet([0.2, 0.1, 0.1], 200)
    is_big = rng.random(200) < 0.7
    rows = zip(
        np.where(is_big, "big", "small").tolist(),
        tokens.tolist(),
        posteriors.tolist(),
        strict=True,
    )
    membership_df = frame(MEMBERS_SCHEMA, *rows)
    targets = MixTargets(
        {"a": 5, "b": 8, "c": 7},
        {"big": 1, "small": 1},
        size=0.8,
        max_rate=2,
        tolerance=1e-5,
    )
    mixture = fit_mixture(membership_df, "abc", targets)
    fitted_rates = np.array(
        [rate for (rate,) in membership_df.select(mixture.rate()).collect()]
    )

    memberships = np.column_stack([posteriors, is_big, ~is_big])
    target_tokens = 0.8 * tokens.sum() * np.array([0.25, 0.4, 0.35, 0.5, 0.5])
    preconditioner = np.linalg.pinv(memberships.T * tokens @ memberships, rcond=1e-12)
    rates = np.full(200, 0.8)
    for _ in range(3000):
        gradient = memberships @ preconditioner @ (
            rates * tokens @ memberships - target_tokens
        ) + targets.evenness * (rates - 0.8)
        rates = np.clip(rates - 0.9 * gradient, 0, 2)
    assert fitted_rates == pytest.approx(rates, abs=0.01)
    assert (fitted_rates.min(), fitted_rates.max()) == (0, 2)
    assert fitted_rates * tokens @ memberships == pytest.approx(target_tokens, rel=0.04)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_per_source_targets_scale_to_thousands_of_sources(
    frame, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    tokens = np.arange(3000) % 9 + 1
    rows = [
        (n, f"site{n}" if n else None, "meow " * size)
        for n, size in enumerate(tokens.tolist())
    ]
    docs = frame("doc_id bigint, source string, text string", *rows)
    plan = sorted(
        plan_mix(docs, KEYWORD_CLASSIFIER, MixTargets({}, evenness=0)).collect()
    )
    assert [row.rate for row in plan] == pytest.approx(
        tokens.sum() / np.sqrt(tokens).sum() / np.sqrt(tokens)
    )


def test_conflicting_source_and_domain_targets_give_least_squares_solution(frame):
    rng = np.random.default_rng(2)
    tokens = rng.integers(50, 100, 600)
    posteriors = rng.dirichlet([1, 1], 600)
    weights = rng.uniform(1, 2, 600)
    sources = [f"site{i}" for i in range(600)]
    membership_df = frame(
        MEMBERS_SCHEMA, *zip(sources, tokens.tolist(), posteriors.tolist(), strict=True)
    )
    targets = MixTargets(
        {"a": 3, "b": 2}, dict(zip(sources, weights, strict=True)), evenness=0
    )
    fitted_rates = dict(
        fit_mixture(membership_df, "ab", targets)
        .with_rates(membership_df)
        .select("source", "rate")
        .collect()
    )

    target_tokens = tokens.sum() * np.array([0.6, 0.4, *weights / weights.sum()])
    rates, *_ = np.linalg.lstsq(
        np.column_stack([posteriors, np.eye(600)]).T * tokens, target_tokens
    )
    assert [fitted_rates[source] for source in sources] == pytest.approx(rates)


def test_handles_edge_case_rows_and_infeasible_target(frame):
    rows = (
        [(n, "web", "meow " * 10) for n in range(60)]
        + [(None, None, "woof")]
        + [(70, "rare", "woof")] * 2
    )
    docs = frame(
        "doc_id bigint, source string, text string",
        *rows,
        (80, "web", None),
        (81, "empty", ""),
    )
    docs = docs.withColumn("rate", lit("clash"))
    targets = MixTargets({"cats": 1, "dogs": 1, "fish": 5})
    plan = plan_mix(docs, KEYWORD_CLASSIFIER, targets)
    rates = plan.filter("doc_id IS NULL OR doc_id >= 70").select(
        "doc_id", "rate", "copies"
    )
    assert_rows(
        rates, [(None, 4.0, 4), (70, 4.0, 4), (70, 4.0, 4), (80, 0.0, 0), (81, 0.0, 0)]
    )
    mixed = mix_documents(docs, KEYWORD_CLASSIFIER, targets)
    assert mixed.columns == docs.columns
    assert_rows(
        mixed.groupBy("doc_id").count(),
        plan.filter("copies > 0").groupBy("doc_id").sum("copies").collect(),
    )


def test_mixes_by_source_only_without_domain_labels(frame):
    docs = frame(
        "doc_id bigint, source string, text string",
        (1, "a", LONG_TEXT),
        (2, "b", LONG_TEXT),
    )
    classifier = train_domain_classifier(docs, frame("doc_id bigint, domain string"))
    targets = MixTargets({"en": 1}, {"a": 3, "b": 1}, evenness=0)
    assert_rows(
        plan_mix(docs, classifier, targets).select("source", "rate"),
        [("a", 1.5), ("b", 0.5)],
    )
    assert plan_mix(docs.limit(0), classifier, targets).count() == 0


def test_sample_mix_meets_domain_targets(spark, sample_dir, sample_docs):
    plan = mixing_rates(spark, sample_dir).collect()
    assert len(plan) == len(sample_docs)
    for domain, weight in TRAINING_MIX.domains.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.memberships[domain] for row in plan
        )
        assert expected_tokens / sum(row.n_tokens for row in plan) == pytest.approx(
            weight, abs=0.03
        )
