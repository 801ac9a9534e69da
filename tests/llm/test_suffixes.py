"""Suffix arrays and shared prefixes against plain sorting of all suffixes."""

import random

import numpy as np

from retailbank.llm.suffixes import common_prefixes, suffix_array


def _common(one, other):
    return next((n for n, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def test_suffixes_match_plain_sorting():
    draw = random.Random(1)
    for _ in range(150):
        letters = draw.choice(["a", "ab", "abcdefgh"])
        strings = ["".join(draw.choice(letters) for _ in range(draw.randint(1, 25))) for _ in range(draw.randint(1, 8))]
        strings += strings[: draw.randint(0, 8)]
        text = np.array([x for s in strings for x in (*(ord(c) + 1 for c in s), 0)], np.uint16)
        # each closing zero gets a value of its own, in the order of place
        apart = [(int(x), 0 if x else at) for at, x in enumerate(text)]
        expected = sorted(range(len(text)), key=lambda at: apart[at:])
        order = suffix_array(text)
        assert order.tolist() == expected
        shared = common_prefixes(text, order)
        assert [shared[b] for b in expected[1:]] == [_common(apart[a:], apart[b:]) for a, b in zip(expected, expected[1:])]
