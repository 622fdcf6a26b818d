"""Near-duplicate groups that are too large for one task, against all pairs of texts."""

import random

import numpy as np
import pytest

from seqframe.llm import near_dedup
from seqframe.llm.components import small_components


def _edited(words, places, mark):
    return " ".join(mark if i in places else w for i, w in enumerate(words))


def _texts():
    """Copies with small edits, pages of one template with their own middle part, and single texts."""
    draw = random.Random(3)
    fresh = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    page, frame = fresh(200), fresh(150)
    texts = [_edited(page, {draw.randrange(200)}, f"edit{i}") for i in range(60)]
    own = [fresh(60) for _ in range(12)]
    texts += [" ".join(frame + own[i % 12][:draw.choice([8, 30, 60])]) for i in range(60)]
    texts += [" ".join(fresh(40)) for _ in range(20)]
    draw.shuffle(texts)
    return texts


def _components(sets):
    left, right = [], []
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                left.append(i)
                right.append(j)
    return small_components(len(sets), np.array(left), np.array(right)).tolist()


@pytest.mark.parametrize("part", [7, 5000])
def test_large_groups_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(near_dedup, "POSTED_PART", part)
    monkeypatch.setattr(near_dedup, "FAMILY_PART", part)
    monkeypatch.setattr(near_dedup, "ANCHORS", 2)
    texts = _texts()
    words = [t.split() for t in texts]
    want = _components([{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in words])
    assert 20 < len(set(want)) < 100
    got = near_dedup.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == want


def test_collisions_connect_what_all_pairs_connect():
    draw = np.random.default_rng(5)
    signs = draw.integers(0, 256, (300, near_dedup.COORDINATES)).astype(np.uint8)
    for i in range(1, 300):
        # Most signatures take over about the threshold's number of values from an earlier one.
        same = draw.permutation(near_dedup.COORDINATES)[:draw.integers(15, 30)]
        signs[i, same] = signs[draw.integers(i), same]
    runs = np.array([0, 1, 120, 300])
    want = np.arange(300)
    for a, b in zip(runs[:-1], runs[1:]):
        alike = (signs[a:b, None] == signs[None, a:b]).sum(2) >= near_dedup.MATCHES
        want[a:b] = a + small_components(b - a, *np.nonzero(alike))
    left, right = near_dedup.colliding_pairs(signs, runs)
    assert small_components(300, left, right).tolist() == want.tolist()
    assert ((signs[left] == signs[right]).sum(1) >= near_dedup.MATCHES).all()
