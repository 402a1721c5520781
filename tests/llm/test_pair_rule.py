import numpy as np
import pyarrow as pa

from outpace.llm.near_duplicates import COORDINATES, HOPELESS, SIMILARITY, SURE, _links_of_block, agreements


def linked(equal_coordinates, shared_of_100):
    """Whether a block links two nodes with so many equal coordinates and shared units (of 100 in either)."""
    x = np.arange(COORDINATES, dtype="<u2")
    y = np.where(np.arange(COORDINATES) < equal_coordinates, x, x + 1000).astype("<u2")
    units = np.arange(shared_of_100), np.arange(shared_of_100, 100)
    cut = len(units[1]) // 2
    sets = [np.sort(np.concatenate([units[0], part])).astype("<u4") for part in (units[1][:cut], units[1][cut:])]
    block = pa.table({"other": [True, False], "root": [7, 8], "units": [s.tobytes() for s in sets],
                      "signature": [v.tobytes() for v in (x, y)]})
    return _links_of_block(block).num_rows == 1


def test_pairs_of_large_buckets_are_judged_by_signatures_first_like_all_others():
    sure, hopeless = int(np.ceil(SURE * COORDINATES)), int(HOPELESS * COORDINATES) - 1
    near, far = int(100 * SIMILARITY), int(100 * SIMILARITY) - 1
    assert linked(sure, far) and linked(COORDINATES, near)
    assert not linked(hopeless, near) and not linked(0, far)
    between = int(SIMILARITY * COORDINATES)
    assert linked(between, near) and not linked(between, far)


def test_agreements_equal_a_comparison_of_each_pair():
    rng = np.random.default_rng(1)
    x, y = (rng.integers(0, 3, (n, COORDINATES)).astype("<u2") for n in (5, 9))
    assert np.array_equal(agreements(x, y), [[(a == b).mean() for b in y] for a in x])
