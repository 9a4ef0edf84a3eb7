from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import quality


@pytest.mark.parametrize("at_once", [1, 2, 7])
def test_passages_don_t_depend_on_how_many_are_encoded_together(monkeypatch, at_once):
    rng = np.random.default_rng(1)
    texts = ["  " + " ".join(rng.choice(["a", "Bb.", "c1", "\n", "é", "the the"], n)) for n in (0, 1, 99, 100, 101, 1500)]
    encoded = lambda: [quality.encode_passages(np.frombuffer(t.encode(), dtype=np.uint8)) for t in texts]
    together = encoded()
    monkeypatch.setattr(quality, "PASSAGES_AT_ONCE", at_once)
    assert all(np.array_equal(a, b) for a, b in zip(together, encoded()))
