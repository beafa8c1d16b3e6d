"""Topic suggestion avoids shuffling every candidate topic, even with many rare tags."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from pageledger.models.topics import suggest_topics
from tests.support.builders import collect_by_key, make_df, page
from tests.support.effort import broadcast_limit_conf, counting_shuffled_rows


def test_rules_above_broadcast_limit_yield_exact_suggestions_with_bounded_shuffle(
    spark, settings
):
    rng = random.Random(4)
    topics = [f"topic:{n}" for n in range(25)]
    tags_by_url = {
        f"u{n}": {f"channel:{n % 2}", f"story:{n // 2}", *rng.sample(topics, 3)}
        for n in range(400)
    }
    tag_counts = Counter(tag for tags in tags_by_url.values() for tag in tags)
    cooccurrences = Counter(
        (tag, other) for tags in tags_by_url.values() for tag in tags for other in tags
    )

    expected = {}
    for url, tags in tags_by_url.items():
        miss_probs = {
            t: {
                tag: 1 - cooccurrences[tag, t] / (tag_counts[tag] + 2)
                for tag in sorted(tags)
            }
            for t in set(topics) - tags
        }
        top_topics = sorted(
            (round(math.prod(probs_by_tag.values()), 9), topic)
            for topic, probs_by_tag in miss_probs.items()
        )[:3]
        for rank, (miss_prob, topic) in enumerate(top_topics, 1):
            expected[url, rank] = (
                topic,
                pytest.approx(1 - miss_prob),
                min(miss_probs[topic], key=miss_probs[topic].get),
            )

    settings(broadcast_limit_conf(60_000))
    with counting_shuffled_rows() as shuffle_counts:
        suggestions_df = suggest_topics(
            make_df(
                spark, [page(url, sorted(tags)) for url, tags in tags_by_url.items()]
            )
        )
    assert collect_by_key(suggestions_df, 2) == expected
    assert max(shuffle_counts) < 10 * sum(
        map(len, tags_by_url.values())
    ), "each tag is asked about a few topics only"
