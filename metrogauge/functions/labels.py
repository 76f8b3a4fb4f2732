"""Firm-age and education categories of the workforce panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions import ColumnOrName, as_column

# Published labels. A label's code is its index in FIRM_AGES or EDUCATIONS; 0 is the total.
ALL_AGES = "All Firm Ages"
YOUNG_AGES = ("0-1 Years", "2-3 Years", "4-5 Years")
FIRM_AGES = (ALL_AGES, *YOUNG_AGES)

ALL_EDUCATION = "All Education Categories"
EDUCATION_LEVELS = (
    "Less than high school",
    "High school or equivalent, no college",
    "Some college or Associate degree",
    "Bachelor's degree or advanced degree",
)
BACHELORS = EDUCATION_LEVELS[-1]
EDUCATIONS = (ALL_EDUCATION, *EDUCATION_LEVELS)

# Short tags that replace the detail labels in analysis tables.
FIRM_AGE_TAGS = dict(zip(YOUNG_AGES, ("_0_1_years", "_2_3_years", "_4_5_years")))
EDUCATION_TAGS = dict(
    zip(EDUCATION_LEVELS, ("_less_high", "_high_school", "_associate", "_bachelors"))
)

NUM_SLOTS = len(FIRM_AGES) * len(EDUCATIONS)


def firm_age_is(*labels: str) -> Column:
    """Return whether ``firmage_label`` exactly matches one of ``labels``."""
    return F.col("firmage_label").isin(*labels)


def education_is(*labels: str) -> Column:
    """Return whether ``education_label`` exactly matches one of ``labels``."""
    return F.col("education_label").isin(*labels)


def has_known_labels() -> Column:
    """Return whether both of a row's labels are published categories, including totals."""
    return firm_age_is(*FIRM_AGES) & education_is(*EDUCATIONS)


def is_total_row() -> Column:
    """Return whether a row is a firm-age or education total. A null label is not a total."""
    return F.equal_null("firmage_label", F.lit(ALL_AGES)) | F.equal_null(
        "education_label", F.lit(ALL_EDUCATION)
    )


def recode(
    label: ColumnOrName, codes: Mapping[str, object], keep_unknown: bool = False
) -> Column:
    """Map labels to codes. Unmapped labels become null unless ``keep_unknown`` is set."""
    label = as_column(label)
    lookup = F.create_map(*(F.lit(item) for pair in codes.items() for item in pair))
    code = F.try_element_at(lookup, label)
    return F.coalesce(code, label) if keep_unknown else code


def _encode_label(label_col: str, labels: Sequence[str]) -> Column:
    return recode(label_col, {label: code for code, label in enumerate(labels)})


def get_slot_index(firm_age: str, education: str) -> int:
    """Return a label pair's row-major index in a quarter's 4 x 5 firm-age by education matrix."""
    return FIRM_AGES.index(firm_age) * len(EDUCATIONS) + EDUCATIONS.index(education)


def slot() -> Column:
    """Compute :func:`get_slot_index` for each panel row; null if either label is unknown."""
    age = _encode_label("firmage_label", FIRM_AGES)
    education = _encode_label("education_label", EDUCATIONS)
    return age * len(EDUCATIONS) + education
