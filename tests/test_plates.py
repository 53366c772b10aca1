import random
from string import ascii_uppercase, digits

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docledger.functions.similarity import find_best_plate_matches
from docledger.operators import plate_index
from docledger.operators.plates import resolve_plates, with_best_plate
from docledger.plans.upkeep import rematch_plates
from docledger.schemas import DELIVERIES, FLEET
from tests.plain_ledger import best_plate
from tests.support import PLATES, make_delivery, make_df, make_store, collect_rows

EXPECTED_PLATE_MATCHES = {
    "AB123CD": "AB123CD",
    "AB128CD": "AB123CD",
    "EF456CD": "EF456GH",
    "3CDAB12": "AB123CD",
    "AB1WXYZ": "AB1WXYZ",
    # The similarity score is asymmetric: this plate would match with the arguments swapped.
    "AB2C3D1": "AB2C3D1",
    # The threshold is exclusive, so a score of exactly 0.5 does not match.
    "AB1XY": "AB1XY",
    "": "",
    None: None,
}


@pytest.fixture
def seen(spark):
    return make_df(
        spark,
        "seen string, plate string",
        [(plate, plate) for plate in EXPECTED_PLATE_MATCHES],
    )


@given(
    st.lists(st.text("AB1é", max_size=7), min_size=1, max_size=5),
    st.lists(
        st.text("AB12", min_size=1, max_size=7), min_size=1, max_size=6, unique=True
    ),
)
def test_pruned_search_matches_brute_force(plates, fleet):
    matches = find_best_plate_matches(pd.Series(plates), fleet)
    assert list(matches.itertuples(index=False)) == [
        best_plate(plate, fleet) for plate in plates
    ]


def test_plates_resolve_only_above_similarity_threshold(spark, seen):
    assert (
        dict(
            collect_rows(
                resolve_plates(seen, make_df(spark, FLEET, PLATES)), "seen", "plate"
            )
        )
        == EXPECTED_PLATE_MATCHES
    )


def test_empty_fleet_leaves_plates_unchanged(spark, seen):
    resolved_df = resolve_plates(seen, make_df(spark, FLEET, []))
    assert set(collect_rows(resolved_df, "seen <=> plate", "in_fleet")) == {
        (True, False)
    }


@pytest.mark.parametrize("block", [1, 2, 100])
def test_priority_breaks_ties_for_broadcast_and_shuffled_fleet(spark, seen, block):
    fleet = [
        ("AB123CE", 1),
        ("AB123CF", 1),
        ("AB123CD", 2),
        ("EF456GH", 3),
        ("AB123CA", 4),
    ]
    matches_df = with_best_plate(seen, make_df(spark, FLEET, fleet[::-1]), block)
    fleet_plates = [plate for plate, _ in fleet]
    expected = sorted(
        (plate, *best_plate(plate, fleet_plates))
        for plate in EXPECTED_PLATE_MATCHES
        if plate is not None
    )
    assert collect_rows(matches_df, "plate", "best_plate", "score") == [
        (None, None, None),
        *expected,
    ]


def test_large_fleet_matches_all_pairs_result_with_few_candidates(spark, monkeypatch):
    def generate_plate() -> str:
        return "".join(
            rng.choice(digits if 2 <= n < 5 else ascii_uppercase) for n in range(7)
        )

    def add_typo(plate: str) -> str:
        index = rng.randrange(7)
        return (
            plate[:index]
            + rng.choice(["", "8", "XX"])
            + plate[index + rng.randint(1, 2) :]
        )

    def candidate_pairs_spy(*args):
        pair_counts.append(original_candidate_pairs(*args).count())
        return original_candidate_pairs(*args)

    rng = random.Random(1)
    pair_counts = []
    original_candidate_pairs = plate_index.candidate_pairs
    monkeypatch.setattr(plate_index, "candidate_pairs", candidate_pairs_spy)
    fleet_plates = list(
        dict.fromkeys(
            [*(generate_plate() for _ in range(20_000)), "AB", "TRAILER NUMBER 12345"]
        )
    )
    plates = {
        *fleet_plates[:50],
        *map(add_typo, fleet_plates[:400]),
        *(generate_plate() for _ in range(50)),
    }
    plates = sorted(plates | {"", "A", "???????", "TRAILER NUMBER 1"})
    fleet_df = make_df(
        spark, FLEET, [(plate, priority) for priority, plate in enumerate(fleet_plates)]
    )
    matches_df = with_best_plate(make_df(spark, "plate string", zip(plates)), fleet_df)
    expected = find_best_plate_matches(pd.Series(plates), fleet_plates).itertuples(
        index=False
    )
    assert collect_rows(matches_df) == [
        (plate, *best) for plate, best in zip(plates, expected)
    ]
    assert sum(pair_counts) < len(plates) * len(fleet_plates) / 500


def test_rematching_updates_only_plate_and_is_idempotent(spark, tmp_path):
    def make_deliveries(*plates):
        return [
            make_delivery(n, n, plate=plate, driver="Ada")
            for n, plate in enumerate(plates)
        ]

    store = make_store(
        spark, tmp_path, make_deliveries("AB123CD", "AB128CD", "ab123cd")
    )
    assert collect_rows(rematch_plates(store), "id", "changed") == [
        (1, True),
        (2, False),
    ]
    expected_df = make_df(
        spark, DELIVERIES, make_deliveries("AB123CD", "AB123CD", "ab123cd")
    )
    assert collect_rows(store.read(DELIVERIES)) == collect_rows(expected_df)
    assert collect_rows(rematch_plates(store), "id", "changed") == [(2, False)]
