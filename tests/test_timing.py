"""Doses matched to their due times, against a search over all pairings."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from golden import jan, sources
from renalwatch import Params, Relations
from renalwatch.plans.timing import paired_times

times = st.lists(st.integers(0, 12), max_size=4)


@settings(max_examples=400, deadline=None)
@given(due=times, doses=times.map(set), reach=st.lists(st.integers(1, 6), min_size=4, max_size=4))
def test_pairing_is_the_first_of_the_cheapest(due, doses, reach):
    due, doses = sorted(due), sorted(doses)
    ways = itertools.product([*range(len(doses)), 99], repeat=len(due))  # 99 is no dose, after all others
    single = [w for w in ways if all(n == 99 or w.count(n) == 1 for n in w)]
    best = min(single, key=lambda w: (sum(reach[i] if n == 99 else abs(doses[n] - due[i]) for i, n in enumerate(w)), w))
    found = paired_times(np.array(due, int), np.array(reach[: len(due)], int), np.array(doses, int))
    assert [99 if n < 0 else n for n in found] == list(best)


def test_dose_timing(spark):
    orders = [
        (1, 0, jan(1, 8), jan(3), 12, 11),  # due at 8 and 20 o'clock for two days
        (1, 0, jan(3, 8), jan(3, 9), 12, 12),
        (1, 0, jan(3, 8), jan(3, 8), 12, 13),  # cancelled
        (1, 2, jan(1, 8), jan(2), None, 14),  # as needed
        (7000001, 0, jan(1, 8), jan(3), 12, 15),
    ]
    doses = [(1, 0, jan(1, 7, 30)), (1, 0, jan(1, 7, 30)), (1, 0, jan(1, 9)), (1, 0, jan(2, 9, 45)), (1, 0, jan(3, 3)), (1, 2, jan(1, 20))]
    src = sources(spark, med_admin=doses)
    schema = "encounter_key long, medication_key long, start_ts timestamp_ntz, stop_ts timestamp_ntz, interval_hours int, order_key long"
    src = src.replace(med_order=spark.createDataFrame(orders, schema))
    got = sorted((tuple(r) for r in Relations(src, Params()).dose_timing.collect()), key=lambda r: r[3])
    assert got == [
        (1, 11, "vancomycin", jan(1, 8), jan(1, 7, 30), -30.0),
        (1, 11, "vancomycin", jan(1, 20), None, None),
        (1, 11, "vancomycin", jan(2, 8), jan(2, 9, 45), 105.0),
        (1, 11, "vancomycin", jan(2, 20), None, None),
        (1, 12, "vancomycin", jan(3, 8), jan(3, 3), -300.0),
    ]
