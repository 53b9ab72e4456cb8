"""Near-duplicate links against weighted similarities of all pairs of made-up texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from attendlens.llm import neardup


def weighted_shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))


def similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def test_a_block_returns_links_that_join_classes(spark):
    block = neardup._Block(0.5)
    for node, elements in ((1, [1, 2, 3]), (2, [1, 2, 4]), (3, [9])):
        block.nodes.append(node)
        block.classes.append(node)
        block.sets.append(neardup.np.array(elements, neardup.np.uint32))
    found = list(block.links(7, 7, neardup.np.array([1, 2, 3, 4], neardup.np.uint32)))
    assert found == [(1, 7), (2, 7)]
    assert list(block.links(8, 7, neardup.np.array([1, 2, 3], neardup.np.uint32))) == []
