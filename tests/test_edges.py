"""Edge cases of the rules, each on a few rows made up for the test."""

import datetime as dt

from golden import d, jan, sources
from renalwatch import Params, Relations

VANC, PIPTAZO, GENT, ACYC, KETO, APAP = 0, 1, 2, 3, 4, 5


def rel(spark, **rows):
    return Relations(sources(spark, **rows), Params())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streak_counts_rows_not_days(spark):
    r = rel(spark, med_admin=[(1, VANC, jan(x, 8)) for x in (1, 5, 9)])
    assert rows(r.exposure_episodes) == [(1, d(9), d(9), d(11))]
    broken = rel(spark, med_admin=[(1, VANC, jan(x, 8)) for x in (1, 5, 9)] + [(1, APAP, jan(3, 8))])
    assert rows(broken.exposure_episodes) == []


def test_undosed_days_are_bridged(spark):
    doses = [(1, m, jan(x, 8)) for x in (1, 6) for m in (GENT, ACYC, KETO)]
    r = rel(spark, med_admin=doses)
    assert rows(r.exposure_episodes) == [(1, d(1), d(6), d(8))]
    assert rows(r.exposure_duration) == [(1, 6)]


def test_distinct_products_and_routes(spark):
    medication = [
        (0, "Vancomycin 1 g", "IV"), (1, "VANCOMYCIN 500 MG", "IV"), (2, "Ibuprofen susp", None),
        (3, "Tobramycin solution", "Inhaled"), (4, "valacyclovir 1 g tablet", "Oral"), (5, "Saline", "IV"),
    ]
    doses = [(1, k, jan(2, 8)) for k in (0, 1, 2, 3)]
    r = rel(spark, medication=medication, med_admin=doses)
    assert rows(r.daily_drug_summary) == [(1, d(2), 3, True, False)]
    r2 = rel(spark, medication=medication, med_admin=[(1, 4, jan(2, 8)), (1, 5, jan(2, 9))])
    assert rows(r2.daily_drug_summary) == [(1, d(2), 1, False, False)]


def test_route_with_trailing_space_is_not_iv(spark):
    medication = [(0, "Vancomycin 1 g", "IV ")]
    r = rel(spark, medication=medication, med_admin=[(1, 0, jan(x, 8)) for x in (1, 2, 3)])
    assert rows(r.exposure_episodes) == []
    assert rows(r.vanc_iv_starts) == []


def _injury_case(spark, base, value):
    doses = [(1, m, jan(10, 8)) for m in (GENT, ACYC, KETO)]
    labs = [(1, 0, jan(9, 6), base, None, "mg/dL"), (1, 0, jan(11, 6), value, None, "mg/dL")]
    return rel(spark, med_admin=doses, lab_result=labs)


def test_double_boundaries_as_written(spark):
    assert rows(_injury_case(spark, "0.9", "1.2").aki_events) == []
    assert rows(_injury_case(spark, "1.0", "1.3").aki_events) == [(1, d(11), 1.3, "0.3mgdl")]
    # 0.8 * 1.5 is 1.2000000000000002 in doubles, so only the rise criterion holds.
    assert rows(_injury_case(spark, "0.8", "1.2").aki_events) == [(1, d(11), 1.2, "0.3mgdl")]


def test_injury_needs_half_a_milligram(spark):
    assert rows(_injury_case(spark, "0.2", "0.49").aki_events) == []
    assert rows(_injury_case(spark, "0.2", "0.50").aki_events) == [(1, d(11), 0.5, "50pct")]


def test_micromolar_spellings(spark):
    labs = [(1, 0, jan(1, 6), "132.6", None, u) for u in ("umol/L", "µmol/L", "μmol/L", "UMOL/L")]
    labs += [(1, 0, jan(1, 6), x, None, "mg/dL") for x in ("<0.20", "", "1,2", "NaN", " 1.2 ", "1234567890")]
    labs += [(1, 0, jan(1, 6), None, "1.4", "mg/dL")]
    got = sorted((r[2] is None, r[2]) for r in rel(spark, lab_result=labs).creatinine_results.collect())
    assert [v for _, v in got] == [1.2, 1.5, 1.5, 1.5, 1.5] + [None] * 6


def test_unit_attribution_ties(spark):
    doses = [(1, m, jan(10, 8)) for m in (GENT, ACYC, KETO)]
    labs = [(1, 0, jan(9, 6), "0.5", None, "mg/dL"), (1, 0, jan(11, 6), "1.0", None, "mg/dL")]
    events = [(1, jan(11, 1), None), (1, jan(11, 2), "PICU"), (1, jan(11, 2), "NICU"), (1, jan(10, 2), "MICU")]
    r = rel(spark, med_admin=doses, lab_result=labs, location_event=events)
    assert rows(r.unit_attribution) == [(1, d(11), "NICU")]


def test_unknown_unit_and_null_stay_apart(spark):
    doses = [(e, m, jan(10, 8)) for e in (1, 2) for m in (GENT, ACYC, KETO)]
    labs = [(e, 0, jan(day, 6), v, None, "mg/dL") for e in (1, 2) for day, v in ((9, "0.5"), (11, "1.0"))]
    events = [(2, jan(11, 3), "UNKNOWN")]
    r = rel(spark, med_admin=doses, lab_result=labs, location_event=events)
    assert rows(r.aki_by_unit) == [("UNKNOWN", 1), ("UNKNOWN", 1)]


def test_baseline_pools_episodes(spark):
    doses = [(1, m, jan(x, 8)) for x in (3, 20) for m in (GENT, ACYC, KETO)] + [(1, APAP, jan(10, 8))]
    labs = [(1, 0, jan(3, 6), "1.0", None, "mg/dL"), (1, 0, jan(15, 6), "0.5", None, "mg/dL")]
    r = rel(spark, med_admin=doses, lab_result=labs)
    assert rows(r.baseline_creatinine) == [(1, 0.5, "lowest_6mo")]
    assert rows(r.aki_events) == [(1, d(3), 1.0, "50pct")]
    assert rows(r.time_to_aki) == [(1, -17), (1, 0)]


def test_baseline_window_clamps_month_end(spark):
    start = dt.datetime(2023, 8, 31, 8)
    doses = [(1, m, start) for m in (GENT, ACYC, KETO)]
    labs = [(1, 0, dt.datetime(2023, 2, 27, 6), "0.3", None, "mg/dL"),
            (1, 0, dt.datetime(2023, 2, 28, 6), "0.6", None, "mg/dL"),
            (1, 0, dt.datetime(2023, 8, 31, 6), "0.7", None, "mg/dL")]
    assert rows(rel(spark, med_admin=doses, lab_result=labs).baseline_creatinine) == [(1, 0.6, "lowest_6mo")]


def test_nares_and_culture_windows(spark):
    doses = [(1, VANC, jan(10, 8))]
    labs = [(1, 1, jan(10 + k, 12), None, "Negative", None) for k in (-8, -7, 3, 4)]
    labs += [(1, 2, t, None, "No growth", None) for t in (jan(11, 23, 59), jan(12, 0), jan(13, 23, 59), jan(14, 0))]
    r = rel(spark, med_admin=doses, lab_result=labs)
    assert sorted(x[1] for x in r.nares_window_results.collect() if x[4] == 1) == [d(3), d(13)]
    cultures = [x[1] for x in r.culture_window_results.collect() if "culture" in x[2]]
    assert sorted(cultures) == [d(12), d(13)]


def test_culture_text_rules(spark):
    doses = [(1, VANC, jan(10, 8)), (2, VANC, jan(10, 8))]
    labs = [(1, 2, jan(12, 6), None, "Gram negative rods", None), (2, 2, jan(12, 6), None, "MRSA detected", None)]
    assert rows(rel(spark, med_admin=doses, lab_result=labs).culture_72h) == [(1, 0, 1, 1), (2, 0, 0, 1)]


def test_reversed_combination_name_is_not_piptazo(spark):
    medication = [(0, "Tazobactam/Piperacillin", "IV"), (1, "Gentamicin", "IV"), (2, "Acyclovir", "IV"),
                  (3, "Ketorolac", "IV")]
    doses = [(1, k, jan(2, 8)) for k in (0, 1, 2, 3)]
    assert rows(rel(spark, medication=medication, med_admin=doses).risky_pairs) == [(1, False, False, True)]


def test_readmission_edges(spark):
    t = jan(1, 12)
    enc = [
        (1, 10, jan(1), t), (2, 10, jan(2), t),
        (3, 20, jan(1), t), (4, 20, jan(5), t + dt.timedelta(days=30)),
        (5, 30, jan(1), t), (6, 30, jan(5), t + dt.timedelta(days=30, microseconds=1)),
        (7, None, jan(1), t), (8, None, jan(2), t + dt.timedelta(days=1)),
        (9, 40, jan(1), None), (10, 40, jan(2), None),
    ]
    got = {r[0]: r[3] for r in rel(spark, encounter=enc).readmission_flags.collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0, 10: 0}


def test_staging_window_and_fallback(spark):
    doses = [(1, VANC, jan(10, 8))]
    labs = [(1, 0, jan(3, 7, 59), "1.0", None, "mg/dL"), (1, 0, jan(3, 8), None, "1.4", "mg/dL")]
    r = rel(spark, med_admin=doses, lab_result=labs)
    assert [(x[1], str(x[2])) for x in r.creatinine_series.collect()] == [(jan(3, 8), "1.4000000000")]
    core = sorted((x[2] is None, x[2]) for x in r.creatinine_results.collect())
    assert [v for _, v in core] == [1.0, None]


def test_stage_ignores_order(spark):
    doses = [(e, VANC, jan(10, 8)) for e in (1, 2, 3)]
    labs = [(1, 0, jan(11, 6), "2.0", None, None), (1, 0, jan(12, 6), "0.9", None, None),
            (2, 0, jan(11, 6), "4.0", None, None), (3, 0, jan(11, 6), "<0.2", None, None)]
    got = {r[0]: r[3] for r in rel(spark, med_admin=doses, lab_result=labs).kdigo_stage.collect()}
    assert got == {1: 2, 2: 3, 3: 0}


def test_cutoff_is_midnight_and_unbounded(spark):
    doses = [(1, VANC, dt.datetime(2023, 12, 2, 23, 59)), (1, VANC, dt.datetime(2023, 12, 3, 0, 0)),
             (1, VANC, dt.datetime(2024, 3, 1, 8))]
    assert rows(rel(spark, med_admin=doses).recent_cohort) == [
        (1, dt.datetime(2023, 12, 3), dt.datetime(2024, 3, 1, 8))
    ]


def test_author_versions_and_note_bodies(spark):
    doses = [(1, VANC, jan(1, 8))]
    note = [(1, 1, 20240104, 1, "Nephrology"), (2, 1, 20240104, 2, "Pharmacy"), (3, 1, 20240104, 1, "Cardiology")]
    text = [(1, "x"), (1, "addendum"), (2, "y")]
    provider = [(1, 0, "Resident"), (2, 1, "Pharmacist")]
    got = rows(rel(spark, med_admin=doses, note=note, note_text=text, provider=provider).notes_context)
    assert [(r[2], r[3], r[5]) for r in got] == [(1, None, "addendum"), (1, None, "x"), (2, "Pharmacist", "y")]


def test_empty_sources(spark):
    empty = {t: [] for t in ("med_admin", "lab_result", "location_event", "encounter", "note", "note_text")}
    r = rel(spark, **empty)
    assert rows(r.aki_incidence) == [(0, 0)]
    assert rows(r.deescalation_eligibility) == [(0, None, None, None, None)]
    assert rows(r.compliance_summary) == [(None, None, 0)]
    assert rows(r.nares_negative_summary) == [(0, None, None)]
    assert rows(r.cohort_by_year) == []


def _stepwise_aki(r):
    from renalwatch.plans import injury

    return rows(injury.aki_events(r.classify_creatinine))


def test_one_pass_injury_matches_the_stepwise_chain(spark):
    # Made-up rows. Encounter 1 has two episodes, [10, 10] and [12, 12], whose
    # risk windows share day 12; a result on day 11 (between them) lowers the
    # pooled baseline to 0.7; day 12 holds a rise-only value, a ratio value,
    # a NULL and an unparsable one; day 16 falls after every window.
    # Encounter 2 has results only after its episode start, so no baseline.
    ntx = (GENT, ACYC, KETO)
    doses = [(1, m, jan(x, 8)) for x in (10, 12) for m in ntx] + [(1, APAP, jan(11, 8))]
    doses += [(2, m, jan(5, 8)) for m in ntx]
    labs = [
        (1, 0, jan(1, 6), "0.9", None, "mg/dL"),
        (1, 0, jan(11, 6), "0.7", None, "mg/dL"),
        (1, 0, jan(12, 6), "1.0", None, "mg/dL"),
        (1, 0, jan(12, 9), "1.06", None, "mg/dL"),
        (1, 0, jan(12, 7), None, None, "mg/dL"),
        (1, 0, jan(12, 8), "<0.20", None, "mg/dL"),
        (1, 0, jan(14, 6), "1.3", None, "mg/dL"),
        (1, 0, jan(16, 6), "176.8", None, "umol/L"),
        (2, 0, jan(6, 6), "0.4", None, "mg/dL"),
        (2, 0, jan(7, 6), "1.45", None, "mg/dL"),
    ]
    r = rel(spark, med_admin=doses, lab_result=labs)
    assert rows(r.exposure_episodes) == [(1, d(10), d(10), d(12)), (1, d(12), d(12), d(14)), (2, d(5), d(5), d(7))]
    assert rows(r.aki_events) == _stepwise_aki(r)
    assert rows(r.aki_events) == [(1, d(12), 1.3, "50pct")]


def test_one_pass_injury_matches_the_stepwise_chain_on_odd_rows(spark):
    from conftest import data_dir

    r = Relations.at(spark, data_dir("odd"), Params())
    assert rows(r.aki_events) == _stepwise_aki(r)


def test_one_pass_lab_evidence_matches_the_stepwise_chain(spark):
    from renalwatch.plans import stewardship

    # Made-up rows: IV vancomycin on 10-12 January gives each encounter an
    # episode starting on the 12th; nares window 3-13, culture window 12-13.
    # Encounter 1: a negative nares screen, a "Negative" creatinine text (not
    # a nares test), a negative and an MRSA-positive culture. Encounter 2: a
    # nares screen after its window and one negative culture.
    doses = [(e, VANC, jan(x, 8)) for e in (1, 2) for x in (10, 11, 12)]
    labs = [
        (1, 1, jan(9, 6), None, "MRSA NOT DETECTED", None),
        (1, 0, jan(10, 6), None, "Negative", None),
        (1, 2, jan(12, 6), None, "No growth at 48 hours", None),
        (1, 2, jan(13, 6), None, "Staphylococcus aureus, methicillin-resistant (MRSA)", None),
        (2, 1, jan(14, 6), None, "Negative", None),
        (2, 0, jan(11, 6), None, "negative", None),
        (2, 2, jan(12, 23, 59), None, "NO GROWTH", None),
    ]
    r = rel(spark, med_admin=doses, lab_result=labs)
    stepwise = stewardship.vanc_appropriateness(r.exposure_episodes, r.nares_decision, r.culture_72h)
    assert rows(r.vanc_appropriateness) == rows(stepwise)
    assert rows(r.vanc_appropriateness) == [(1, d(12), 1, 1, 1, 1, 1, 1, 0), (2, d(12), 0, 0, 1, 0, 1, 0, 1)]


def test_exposure_burden_by_drug(spark):
    # Made-up rows. Encounter 1: an episode on 10-11 January (risk tail 12-13
    # excluded); on the 11th a product holding two drug names counts for both
    # and an ophthalmic acyclovir does not count; it moves from MICU to a unit
    # spelled in lower case with a trailing space on the 11th, and is injured
    # on the 11th. Encounter 2: a one-day episode, no located event, no injury.
    medication = [(0, "Vancomycin 1 g", "IV"), (2, "Gentamicin", "Intravenous"), (3, "Acyclovir", "IV"),
                  (4, "Ketorolac", "iv"), (5, "Acetaminophen", "Oral"), (6, "Tobramycin-Vancomycin", "IV"),
                  (7, "Acyclovir ointment", "Ophthalmic")]
    doses = [(1, m, jan(10, 8)) for m in (GENT, ACYC, KETO)] + [(1, m, jan(11, 8)) for m in (GENT, 6, 7, KETO)]
    doses += [(1, APAP, jan(12, 8)), (1, KETO, jan(13, 8))] + [(2, m, jan(10, 8)) for m in (GENT, ACYC, KETO)]
    labs = [(1, 0, jan(9, 6), "0.8", None, "mg/dL"), (1, 0, jan(11, 6), "1.3", None, "mg/dL")]
    locations = [(1, jan(9, 8), "MICU"), (1, jan(11, 14), "5 west ")]
    r = rel(spark, medication=medication, med_admin=doses, lab_result=labs, location_event=locations)
    got = {tuple(x) for x in r.exposure_burden_by_drug.collect()}
    injured = {("MICU", g, 1, 1, 1, 100.0) for g in ("acyclovir", "gentamicin", "ketorolac")}
    injured |= {("5 WEST", g, 1, 1, 1, 100.0) for g in ("gentamicin", "ketorolac", "tobramycin", "vancomycin")}
    assert got == injured | {(None, g, 1, 1, 0, 0.0) for g in ("acyclovir", "gentamicin", "ketorolac")}


def test_monitoring_worklist(spark):
    # Made-up rows around the as_of day 2024-02-01. Encounters 1-4 have an
    # episode on 30-31 January (risk window to 2 February): 1 was last tested
    # four days before, 2 two days before, 3 never, and 4 only after the day.
    # Encounter 5's episode ended (with its tail) before the day.
    def at(month, day):
        return dt.datetime(2024, month, day, 8)

    doses = [(e, m, at(1, x)) for e in (1, 2, 3, 4) for x in (30, 31) for m in (GENT, ACYC, KETO)]
    doses += [(5, m, at(1, 20)) for m in (GENT, ACYC, KETO)]
    labs = [(1, 0, at(1, 28), "0.9", None, "mg/dL"), (2, 0, at(1, 30), "0.9", None, "mg/dL"),
            (4, 0, at(2, 2), "0.9", None, "mg/dL"), (5, 0, at(1, 1), "0.9", None, "mg/dL")]
    # Encounter 6 was discharged the day before, 8 is a stay without a patient
    # key, and 7000001 only collects unassigned rows; all three are untested.
    doses += [(e, m, at(1, x)) for e in (6, 8, 7000001) for x in (30, 31) for m in (GENT, ACYC, KETO)]
    stays = [(e, None if e == 8 else e, at(1, 1), at(1, 31) if e == 6 else None) for e in (1, 2, 3, 4, 5, 6, 8, 7000001)]
    r = rel(spark, med_admin=doses, lab_result=labs, encounter=stays)
    got = {tuple(x) for x in r.monitoring_worklist.collect()}
    start, end = dt.date(2024, 1, 30), dt.date(2024, 2, 2)
    assert got == {(1, start, end, dt.date(2024, 1, 28), 4), *((e, start, end, None, None) for e in (3, 4, 8))}
    missed = {tuple(x) for x in r.missed_monitoring_days.where("encounter_key in (6, 7000001)").collect()}
    assert missed == {(6, dt.date(2024, 1, 30)), (6, dt.date(2024, 1, 31))}
