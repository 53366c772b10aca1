"""How alike two plates are. No built-in function gives this score, so it runs in Python."""

from collections import Counter
from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pandas as pd


def similarity(known: str, seen: str) -> float:
    """The Ratcliff-Obershelp score, from 0 to 1. It is not symmetric."""
    return SequenceMatcher(a=known, b=seen, autojunk=False).ratio()


def find_best_plate_matches(seen: pd.Series, known: Sequence[str]) -> pd.DataFrame:
    """For each seen plate, the `best_plate` among the known and its `score`; ties to the first.

    Each distinct plate is scored once. The characters that two plates share bound their score
    from above, so the known plates are tried in the order of that bound, usually only one or two.
    """
    lengths = np.array([len(plate) for plate in known])
    counts = {
        c: np.array([plate.count(c) for plate in known]) for c in set().union(*known)
    }

    def best_of(plate: str) -> tuple[str | None, float | None]:
        shared = sum(np.minimum(counts.get(c, 0), n) for c, n in Counter(plate).items())
        bounds = (
            2.0 * shared / (lengths + len(plate)) if plate else 1.0 * (lengths == 0)
        )
        best = (-1.0, 0)
        for place in np.argsort(-bounds, kind="stable"):
            if (bounds[place], -place) < best:
                break
            best = max(best, (similarity(known[place], plate), -place))
        return (known[-best[1]], best[0]) if known else (None, None)

    codes, plates = pd.factorize(seen)
    # A null plate has code -1, which picks the extra last row.
    matches = [*map(best_of, plates), (None, None)]
    return (
        pd.DataFrame(matches, columns=["best_plate", "score"])
        .take(codes)
        .set_index(seen.index)
    )
