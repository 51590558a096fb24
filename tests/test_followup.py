"""Follow-up of injuries and drug levels, source checks and lasting reports, on rows worked out by hand."""

import datetime as dt

from golden import LAB_COMPONENT, LAB_RESULT, LOCATION_EVENT, MED_ADMIN, NOTE, NOTE_TEXT, PROVIDER, ROWS, d, jan, sources
from renalwatch import Params, Relations, jobs
from renalwatch.plans.builds import REPORTS
from renalwatch.sources.checks import source_checks


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_recovery_follows_the_last_raised_day(spark):
    def recovery(*later):
        return rows(Relations(sources(spark, lab_result=LAB_RESULT + list(later)), Params()).aki_recovery)

    assert recovery() == [(1, d(4), d(5), None, None)]
    low, high = (1, 0, jan(6, 6), "0.55", None, "mg/dL"), (1, 0, jan(8, 6), "0.90", None, "mg/dL")
    assert recovery(low, low) == [(1, d(4), d(5), d(6), 2)]
    # A new rise after the fall, and a day with both a raised and a normal value.
    assert recovery(low, high, (1, 0, jan(8, 9), "0.50", None, "mg/dL")) == [(1, d(4), d(8), None, None)]


def test_drug_levels_count_after_the_first_dose(spark):
    levels = [
        (1, 3, jan(1, 6), "40", None, "mcg/mL"),
        (1, 3, jan(2, 6), None, "pending", None),
        (1, 3, jan(3, 6), "12.5", None, "mcg/mL"),
        (1, 3, jan(4, 6), None, "18.0", "mcg/mL"),
    ]
    src = sources(
        spark,
        lab_component=LAB_COMPONENT + [(3, "Vancomycin Level, Trough")],
        lab_result=LAB_RESULT + levels + levels,
        med_admin=MED_ADMIN + MED_ADMIN + [(7000001, 0, jan(1, 8))],
    )
    got = rows(Relations(src, Params()).drug_level_monitoring)
    assert [r[:5] for r in got] == [
        (1, "vancomycin", jan(1, 8), 4, jan(2, 6)),
        (2, "gentamicin", jan(10, 8), 2, None),
    ]
    assert [r[5] for r in got] == [18, None]


def test_every_source_check(spark):
    src = sources(
        spark,
        med_admin=MED_ADMIN + [MED_ADMIN[0], (1, None, jan(1, 9)), (1, 99, jan(1, 9)), (99, 5, jan(1, 9))],
        # The last two differ only in where the NULL is.
        lab_result=LAB_RESULT
        + [LAB_RESULT[0], (1, 77, jan(1), "1", None, None), (98, 0, jan(1), "abc", None, "mg/dL")]
        + [(1, 1, jan(2), "x", None, None), (1, 1, jan(2), None, "x", None)],
        location_event=LOCATION_EVENT * 3 + [(97, jan(4, 10), None)],
        note=NOTE + [(3, 96, 20240104, 1, "X"), (4, 1, None, 1, "X"), (5, 1, 19000101, 1, "X")],
        note_text=NOTE_TEXT + [(50, "z")],
        provider=PROVIDER + [(2, 0, "A"), (3, 1, "B"), (3, 1, "C")],
    )
    assert rows(source_checks(src)) == [
        ("lab_result", "repeated_rows", 1),
        ("lab_result", "unknown_component", 1),
        ("lab_result", "unknown_encounter", 1),
        ("lab_result", "unparsed_creatinine", 1),
        ("location_event", "repeated_rows", 2),
        ("location_event", "unknown_encounter", 1),
        ("med_admin", "repeated_rows", 1),
        ("med_admin", "unknown_encounter", 1),
        ("med_admin", "unknown_medication", 2),
        ("note", "missing_date", 2),
        ("note", "unknown_encounter", 1),
        ("note_text", "orphan_text", 1),
        ("provider", "current_not_one", 2),
    ]


def test_reports_keep_their_names_in_the_catalog(spark, scratch):
    src = sources(spark)
    names = {table: f"extract_{table}" for table in ROWS}
    for table, name in names.items():
        src.raw(table).createOrReplaceTempView(name)
    first = rows(jobs.catalog_reports(spark, names, root=scratch))
    assert [r[0] for r in first] == sorted(REPORTS)
    assert dict((r[0], r[2]) for r in first)["vanc_appropriateness"] == 3
    # Nothing had been dosed by then: the same names now show the later run only.
    early = dt.date(2040, 1, 1)
    second = {r[0]: r[1:] for r in jobs.catalog_reports(spark, names, as_of=early, root=scratch).collect()}
    assert second["vanc_appropriateness"] == (early, 0)
    assert spark.newSession().table("vanc_appropriateness").count() == 0
