"""Text quality on texts made up for the test."""

import random

import numpy as np
import pandas as pd

from carelake.llm.quality import fit_quality


def test_learns_what_comes_after_the_opening():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(3, 9))) for _ in range(600)]
    opening = " ".join(words[:60])

    def text(good: int) -> str:
        own = words[60:330] if good else words[330:]
        return f"{opening} {' '.join(rng.choices(own, k=200))}"

    rows = pd.DataFrame([(text(i // 2 % 2), i // 2 % 2) for i in range(1600)], columns=["text", "label"])
    scores = fit_quality(rows[:1200]).scores([t.encode() for t in rows["text"][1200:]])
    assert np.mean((scores > 0.5) == (rows["label"][1200:] == 1)) > 0.95
