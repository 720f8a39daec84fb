import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from freshet.llm.mixing import (
    MixTarget,
    choose_exponent,
    mix_sources,
    build_mixture_schedule,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
)

SHARES = np.array([0.01, 0.07, 0.9])
SOURCES = np.array([3, 1, 1])


def weights(exponent):
    raw_weights = np.repeat(SHARES, SOURCES) ** exponent
    return raw_weights / raw_weights.sum()


def test_exponent_meets_entropy_target():
    mix_weights = weights(
        choose_exponent(SHARES, SOURCES, MixTarget(evenness=0.8, max_epochs=100))
    )
    assert -mix_weights @ np.log(mix_weights) == pytest.approx(0.8 * np.log(5))


def test_max_epochs_takes_precedence_over_entropy_target():
    exponent = choose_exponent(
        SHARES, SOURCES, MixTarget(evenness=1, max_epochs=3, budget=0.5)
    )
    assert 0.5 * weights(exponent)[0] / SHARES[0] == pytest.approx(3)


def test_shares_are_unchanged_when_entropy_target_is_already_met():
    assert choose_exponent(SHARES, SOURCES, MixTarget(evenness=0.1)) == 1


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(budget=5, max_epochs=4)


def test_schedule_fills_each_token_quota_in_epoch_order(spark):
    rng = random.Random(8)
    sources = ["web"] * 900 + ["news"] * 120 + [None] * 60
    rows = [
        (n, generate_text(rng, rng.randrange(40)), "aa", source)
        for n, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    target = MixTarget(evenness=0.9, budget=1)
    schedule = build_mixture_schedule(docs, target).collect()
    assert Counter(schedule) == Counter(
        build_mixture_schedule(docs.repartition(5), target).collect()
    )

    token_counts = Counter()
    streams = defaultdict(list)
    for _, text, _, source in rows:
        token_counts[source] += len(text.split()) + 1
    for entry in sorted(schedule, key=lambda entry: entry.token_offset):
        streams[entry.source].append(entry)
    raw_weights = {
        source: count ** schedule[0].exponent for source, count in token_counts.items()
    }
    for source, stream in streams.items():
        *offsets, sampled_tokens = accumulate(
            (entry.n_tokens for entry in stream), initial=0
        )
        assert [entry.token_offset for entry in stream] == offsets
        assert (
            abs(
                sampled_tokens
                - token_counts.total() * raw_weights[source] / sum(raw_weights.values())
            )
            <= 21
        )
        assert [entry.epoch for entry in stream] == [
            offset // token_counts[source] for offset in offsets
        ]
        assert len({(entry.doc_id, entry.epoch) for entry in stream}) == len(stream)
    first_epoch, second_epoch = (
        [e.doc_id for e in streams[None] if e.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert len(streams["web"]) < 900


def test_edge_case_rows_are_sampled_normally(spark):
    docs = make_edge_case_documents(spark)
    upsampled_df = mix_sources(docs, MixTarget(evenness=0, budget=2))
    assert upsampled_df.columns == docs.columns
    assert Counter(upsampled_df.collect()) == Counter(docs.collect() * 2)


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), MixTarget()).collect() == []
