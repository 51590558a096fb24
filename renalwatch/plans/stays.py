"""Where and how long patients stayed: units, shared time, and spells of continuous care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renalwatch.config import CULTURE_NAME, DEFAULT, Params
from renalwatch.functions.columns import bare, col, lit
from renalwatch.plans.stewardship import LAB_NAME, RESULT_TEXT, mrsa_positive
from renalwatch.plans.surveillance import assigned

KEY = "encounter_key"


def last_seen(med_admin: DataFrame, lab_result: DataFrame) -> DataFrame:
    """Per encounter the instant of its last dose or lab result, ``seen_ts``: where an open stay ends."""
    events = med_admin.selectExpr(KEY, "admin_ts AS ts").unionByName(lab_result.selectExpr(KEY, "result_ts AS ts"))
    return events.groupBy(KEY).agg(F.max("ts").alias("seen_ts"))


def unit_times(location_event: DataFrame, encounter: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """From when until when each stay was in which unit: ``unit``, ``since``, ``until``.

    A stay is in a unit from a located event to the first one elsewhere or to
    the discharge, whichever comes first; an open stay counts up to its last
    event. Of several events at one instant the smallest unit name counts.
    Unit names are compared in lower case without surrounding white space.
    """
    events = (
        assigned(location_event, p).where("unit_name IS NOT NULL").groupBy(KEY, "event_ts").agg(F.min("unit_name").alias("unit_name"))
    )
    in_order = Window.partitionBy(KEY).orderBy("event_ts")
    return (
        events.selectExpr(KEY, "event_ts", f"{bare('unit_name')} AS unit")
        .withColumns({"before": F.lag("unit").over(in_order), "last_ts": F.max("event_ts").over(Window.partitionBy(KEY))})
        .where("NOT before <=> unit")
        .withColumn("next_ts", F.lead("event_ts").over(in_order))
        .join(encounter.select(KEY, "patient_key", "discharge_ts"), KEY)
        .selectExpr(
            KEY, "patient_key", "unit", "event_ts AS since", "least(next_ts, coalesce(discharge_ts, last_ts)) AS until"
        )
        .where("since < until")
    )


def mrsa_positive_stays(lab_result: DataFrame, lab_component: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Stays with an MRSA-positive culture on any date, and when the first such result came."""
    cultures = lab_component.where(f"contains({LAB_NAME}, {lit(CULTURE_NAME)})").select("lab_component_key")
    return (
        assigned(lab_result, p)
        .where(mrsa_positive(RESULT_TEXT))
        .join(cultures, "lab_component_key")
        .groupBy(KEY)
        .agg(F.min("result_ts").alias("positive_ts"))
    )


def mrsa_contacts(
    location_event: DataFrame, encounter: DataFrame, lab_result: DataFrame, lab_component: DataFrame, p: Params = DEFAULT
) -> DataFrame:
    """Stays that shared a unit with an MRSA-positive stay, since when and for how many hours.

    Time before the positive result counts too. Each pair of stays appears
    once: of two positive ones, the one found first is ``mrsa_encounter_key``.
    Stays of the same patient are no contacts.

    Stays meet per unit and day, so a busy unit is spread over its days, and
    no long stay is compared with everybody who was ever there. Each stay
    brings along all its times in units: a pair is complete where it first
    meets, and is left out wherever it meets again. So pairs, whose number
    grows with the square of the stays in a unit, are never shuffled.
    """
    stays = (
        unit_times(location_event, encounter, p)
        .groupBy(KEY, "patient_key")
        .agg(F.collect_list(F.struct("unit", "since", "until")).alias("times"))
        .join(mrsa_positive_stays(lab_result, lab_component, p), KEY, "left")
    )
    days = stays.selectExpr("*", "inline(times)").selectExpr(
        "*", "explode(sequence(to_date(since), to_date(until - INTERVAL '0.000001' SECOND))) AS day"
    )
    sources = days.where("positive_ts IS NOT NULL").selectExpr(
        "unit", "day", f"{KEY} AS mrsa_encounter_key", "patient_key AS mrsa_patient", "positive_ts AS found_ts",
        "since AS mrsa_since", "until AS mrsa_until", "times AS mrsa_times",
    )
    first = "positive_ts IS NULL OR struct(found_ts, mrsa_encounter_key) < struct(positive_ts, encounter_key)"
    together = "struct(greatest(a.since, b.since) AS since, least(a.until, b.until) AS until)"
    meetings = (
        f"filter(flatten(transform(times, a -> transform(filter(mrsa_times, b -> b.unit = a.unit), b -> {together}))), "
        "t -> t.since < t.until)"
    )
    # Most stays are in one unit only, where this meeting is the only one.
    shared = f"if(size(times) = 1 AND size(mrsa_times) = 1, array(struct(since, until)), {meetings})"
    return (
        days.join(sources, ["unit", "day"])
        .where(f"{KEY} != mrsa_encounter_key AND NOT (patient_key <=> mrsa_patient AND patient_key IS NOT NULL) AND ({first})")
        .withColumns({"since": F.greatest("since", "mrsa_since"), "until": F.least("until", "mrsa_until")})
        .where("since < until AND to_date(since) = day")
        .selectExpr("mrsa_encounter_key", f"{KEY} AS contact_encounter_key", "since AS first_shared_ts", f"{shared} AS shared")
        .where("first_shared_ts = array_min(shared).since")
        .select(
            "mrsa_encounter_key", "contact_encounter_key", "first_shared_ts",
            col("aggregate(shared, 0L, (sum, t) -> sum + timestampdiff(MICROSECOND, t.since, t.until)) / 3600000000D AS shared_hours"),
        )
    )


def care_spells(encounter: DataFrame, med_admin: DataFrame, lab_result: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Continuous care of each patient: stays that overlap or touch, joined into spells.

    An open stay ends with its last dose or lab result; one that would end
    before it starts takes no time. ``days_to_next`` counts from the day a
    spell ends to the day the patient's next one starts.
    """
    stays = assigned(encounter, p).where("patient_key IS NOT NULL").select(KEY, "patient_key", "admission_ts", "discharge_ts")
    open_stays = stays.where("discharge_ts IS NULL").join(last_seen(med_admin, lab_result), KEY, "left")
    ended = stays.where("discharge_ts IS NOT NULL").withColumnRenamed("discharge_ts", "end_ts").unionByName(
        open_stays.withColumnRenamed("seen_ts", "end_ts").drop("discharge_ts")
    ).withColumn("end_ts", F.greatest("admission_ts", "end_ts"))
    in_order = Window.partitionBy("patient_key").orderBy("admission_ts", KEY)
    covered = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.lead("spell_start").over(Window.partitionBy("patient_key").orderBy("spell_start"))
    return (
        ended.withColumn("starts", F.coalesce(F.col("admission_ts") > covered, F.lit(True)).cast("int"))
        .withColumn("spell", F.sum("starts").over(in_order))
        .groupBy("patient_key", "spell")
        .agg(F.min("admission_ts").alias("spell_start"), F.max("end_ts").alias("spell_end"), F.count("*").alias("stays"))
        .withColumn("next_start", following)
        .selectExpr("patient_key", "spell_start", "spell_end", "stays", "datediff(to_date(next_start), to_date(spell_end)) AS days_to_next")
    )
