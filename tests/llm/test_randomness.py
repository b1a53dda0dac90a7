"""The tests for random strings against plain loops over one string at a time. All strings are made up for the test."""

import math
import random
import time

import numpy as np
import pytest

from ordertally.llm.secrets import ALPHABETS, Strings, known_spans, random_log_chances, random_spans, runs, serial_correlation, uniformity


def _plain(values, size):
    n, chi = len(values), 0.0
    for v in range(size):
        chi += (values.count(v) - n / size) ** 2 / (n / size)
    spread = 2 / (9 * (size - 1))
    even = ((chi / (size - 1)) ** (1 / 3) - (1 - spread)) / math.sqrt(spread)

    high = [v >= size // 2 for v in values]
    a, b = high.count(True), high.count(False)
    found = 1 + sum(x != y for x, y in zip(high, high[1:]))
    mean = 2 * a * b / n + 1
    deviation = math.sqrt(2 * a * b * (2 * a * b - n) / (n * n * (n - 1)))

    centred = [v - sum(values) / n for v in values]
    follow = sum(x * y for x, y in zip(centred, centred[1:])) / sum(x * x for x in centred)
    return even, abs(found - mean) / deviation, abs(follow) * math.sqrt(n)


@pytest.mark.parametrize("size", [16, 32, 64])
def test_statistics(size):
    rng = random.Random(size)
    strings = [[rng.randrange(size) for _ in range(rng.randint(20, 80))] for _ in range(30)]
    together = Strings(np.array([v for s in strings for v in s]), np.array([len(s) for s in strings]))
    got = zip(uniformity(together, size), runs(together, size), serial_correlation(together), strict=True)
    for found, values in zip(got, strings, strict=True):
        assert found == pytest.approx(_plain(values, size))


def test_words_and_patterns_never_pass():
    odd = ["a" * 25, "ab" * 15, "0123456789abcdef" * 3, "thisisaverylongordinaryword"]
    chances = random_log_chances(odd)
    assert all(c != c or c == 0 for c in chances)


def test_strings_that_touch_known_spans_are_not_tested():
    rng = random.Random(4)
    words = ["".join(rng.choices(ALPHABETS["base64"], k=40)) for _ in range(300)]
    text = " ".join(("token=" if i % 3 == 0 else "") + w for i, w in enumerate(words))
    known = known_spans(text)
    tested, found = random_spans(text, known)
    assert tested == 200 and len(found) > 190
    assert not any(a < end and start < b for a, _, b, _ in found for start, _, end in known)
    assert random_spans("", []) == (0, [])


def test_a_long_text_takes_seconds():
    text = " ".join("".join(random.Random(i).choices(ALPHABETS["base64"], k=40)) for i in range(50_000))
    start = time.perf_counter()
    tested, _ = random_spans(text, known_spans(text))
    assert tested == 50_000 and time.perf_counter() - start < 20
