"""Parameters of the medication-safety jobs.

Every rule threshold, pattern list and window length lives here so that a job
is a pure function of its input tables and one frozen ``Params`` value.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Nephrotoxic drugs, matched as case-insensitive substrings of the product name.
NEPHROTOXINS = (
    "gentamicin",
    "tobramycin",
    "amikacin",
    "vancomycin",
    "acyclovir",
    "amphotericin",
    "ibuprofen",
    "ketorolac",
)

# Routes (lower-cased, untrimmed, exact) on which a nephrotoxin does not count.
EXCLUDED_ROUTES = ("ophthalmic", "otic", "topical", "inhaled", "intravesicular", "intrathecal")

# Routes (lower-cased, untrimmed, exact) that count as intravenous.
IV_ROUTES = ("iv", "intravenous")

# Aminoglycosides, matched as case-insensitive substrings of the product name.
AMINOGLYCOSIDES = ("gentamicin", "tobramycin", "amikacin")

# Lower-cased units whose creatinine values are micromolar (micro sign U+00B5,
# plain u, Greek mu U+03BC), and the micromolar-per-mg/dL factor.
MICROMOLAR_UNITS = ("µmol/l", "umol/l", "μmol/l")
MICROMOLAR_PER_MGDL = "88.4"

# Lab names kept by the staging cohort, as case-insensitive substrings.
STAGING_LABS = (
    "creatinine",
    "bun",
    "cystatin",
    "gentamicin level",
    "tobramycin level",
    "amikacin level",
    "vancomycin level",
)

# Note services kept for staging context, compared ignoring case only.
NOTE_SERVICES = (
    "Infectious Disease",
    "Nephrology",
    "Pharmacy",
    "Critical Care Serv",
    "Cardiac Intensive Care Unit",
    "Pediatric Hospital Medicine",
    "Emergency Dept",
    "Oncology",
    "Hematology Oncology",
    "Cardiology",
    "CV Surgery",
    "Interventional Radiology",
    "Medical Imaging",
    "Neonatology",
    "Heart Failure",
)

# Text terms of the MRSA nares and culture rules (matched on lower-cased text).
NARES_NAME_ALL = ("nares", "mrsa")
NARES_NAME_ANY = ("pcr", "screen")
NEGATIVE_TEXT = ("negative", "not detected")
CULTURE_NAME = "culture"
MRSA_ORGANISM = "staphylococcus aureus"
MRSA_MARKERS = ("mrsa", "methicillin-resistant")
CULTURE_NEGATIVE_TEXT = ("no growth", "negative", "normal flora")

DEFAULT_AS_OF = _dt.date(2024, 2, 1)


@dataclass(frozen=True)
class Params:
    """Rule parameters; the defaults reproduce the published reports."""

    as_of: _dt.date = DEFAULT_AS_OF
    lookback_years: int = 6
    nephrotoxins: tuple[str, ...] = NEPHROTOXINS
    excluded_routes: tuple[str, ...] = EXCLUDED_ROUTES
    iv_routes: tuple[str, ...] = IV_ROUTES
    aminoglycosides: tuple[str, ...] = AMINOGLYCOSIDES
    piptazo_pattern: str = "%piperacillin%tazobactam%"
    concurrent_drugs: int = 3
    streak_rows: int = 3
    risk_tail_days: int = 2
    baseline_months: int = 6
    creatinine_pattern: str = "creatinine"
    micromolar_units: tuple[str, ...] = MICROMOLAR_UNITS
    micromolar_per_mgdl: str = MICROMOLAR_PER_MGDL
    mgdl_scale: int = 12
    aki_floor: str = "0.5"
    aki_ratio: str = "1.5"
    aki_rise: str = "0.3"
    nares_days_before: int = 7
    nares_days_after: int = 3
    culture_first_day: int = 2
    culture_last_day: int = 3
    readmit_days: int = 30
    worklist_gap_days: int = 2
    unassigned_encounters: tuple[int, ...] = (7000001,)
    staging_lookback_days: int = 60
    staging_days_before: int = 7
    staging_days_after: int = 14
    staging_labs: tuple[str, ...] = STAGING_LABS
    scr_scale: int = 10
    note_preview_chars: int = 400
    note_services: tuple[str, ...] = field(default=NOTE_SERVICES)

    def __post_init__(self) -> None:
        if self.risk_tail_days < 0:
            raise ValueError("risk_tail_days must not be negative")
        if self.streak_rows < 1:
            raise ValueError("streak_rows must be at least 1")
        if not 0 <= self.scr_scale <= 10:
            raise ValueError("scr_scale must lie in [0, 10]")

    def with_as_of(self, as_of: _dt.date | str) -> "Params":
        if isinstance(as_of, str):
            as_of = _dt.date.fromisoformat(as_of)
        return replace(self, as_of=as_of)


DEFAULT = Params()
