"""Encoders and labels used by ingest, features, analytics and scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the two outcomes (Spanish, as the portfolio charts show them).
OUTCOME_DEFAULT = "Pérdida (Default)"
OUTCOME_REPAID = "Ganancia (Pagado)"

# Decisions shown for a scored application.
DECISION_ALERT = "alert"
DECISION_APPROVED = "approved"


def birth_date_from_age(age: Column, as_of: dt.date) -> Column:
    """1 January of (year of ``as_of`` minus age); NULL age gives NULL."""
    return F.make_date(F.lit(as_of.year) - age, F.lit(1), F.lit(1))


def age_from_birth_date(birth_date: Column, as_of: dt.date) -> Column:
    """Difference of calendar years; birthdays are ignored."""
    return (F.lit(as_of.year) - F.year(birth_date)).cast("int")


AGE_BANDS = ((1, "18-25", 18, 25), (2, "26-35", 26, 35), (3, "36-45", 36, 45),
             (4, "46-55", 46, 55), (5, "56-65", 56, 65), (6, "66+", 66, None))


def age_band(age: Column) -> tuple[Column, Column]:
    """(order, label) of an age's band; NULL below 18 and for an unknown age."""
    order, label = F.lit(None).cast("int"), F.lit(None).cast("string")
    for band, name, low, high in AGE_BANDS:
        inside = age >= low if high is None else age.between(low, high)
        order, label = F.when(inside, band).otherwise(order), F.when(inside, name).otherwise(label)
    return order, label


def risk_to_flag(risk: Column) -> Column:
    """'Risk' gives true, 'No Risk' false, anything else NULL (exact match)."""
    return F.when(risk == "Risk", F.lit(True)).when(risk == "No Risk", F.lit(False))


def flag_to_target(flag: Column) -> Column:
    return flag.cast("int")


def payment_month(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def outcome_label(flag: Column) -> Column:
    return F.when(flag, F.lit(OUTCOME_DEFAULT)).when(~flag, F.lit(OUTCOME_REPAID))


def decision(label: Column) -> Column:
    return F.when(label == 1, F.lit(DECISION_ALERT)).otherwise(F.lit(DECISION_APPROVED))


def probability_pct(p: Column) -> Column:
    """Probability as a percentage, rounded half up to two decimals."""
    return F.round(p * F.lit(100.0), 2)
