"""Study defaults.

Every operator takes its rules as arguments; these are the values the
investment study uses, gathered in one place so that a run can be
reproduced or varied deliberately.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Funding-round types that count as equity investment (venture, growth and
# private equity). Grants, debt, post-IPO and crowdfunding rounds are excluded.
EQUITY_ROUND_TYPES: tuple[str, ...] = (
    "series_a", "seed", "angel", "series_unknown", "private_equity", "series_d",
    "series_b", "convertible_note", "undisclosed", "pre_seed", "corporate_round",
    "series_c", "series_e", "series_i", "series_f", "series_g", "series_h", "series_j",
)

# Phrases that mark a company description as being about AI. Matching is a
# case-insensitive substring test on the full description.
AI_KEYWORDS: tuple[str, ...] = (
    "artificial intelligence",
    "machine learning",
    "deep learning",
    "neural network",
    "computer vision",
    "natural language processing",
)

# Country codes grouped into the study's regions.
USA_CODES: tuple[str, ...] = ("USA",)
CHINA_CODES: tuple[str, ...] = ("CHN", "HKG")
# The secondary vendor marks an unknown nation with "UN"; it is treated as an
# unknown region for investors only.
INVESTOR_UNKNOWN_CODES: tuple[str, ...] = ("UN",)

# Secondary-vendor two-letter codes converted before any stratification.
SECONDARY_TO_ISO: dict[str, str] = {"CH": "CHN", "US": "USA", "HK": "HKG"}

# Extra recoding used only by the per-country report, and the eight countries
# it covers.
COUNTRY_REPORT_RECODE: dict[str, str] = {
    "GBR": "UK", "CA": "CAN", "IS": "ISR", "IN": "IND",
    "DE": "DEU", "SG": "SGP", "JP": "JPN", "FR": "FRA",
}
COUNTRY_REPORT_COUNTRIES: tuple[str, ...] = ("UK", "CAN", "ISR", "IND", "SGP", "JPN", "FRA", "DEU")

# Application codes that make up the security category.
SECURITY_CODES: tuple[int, ...] = (1, 3, 4, 7, 8, 11, 15, 16, 17)

# Imputation strata, finest first. Acquisitions have no stage, so they use
# only the levels without it.
VC_IMPUTATION_LEVELS: tuple[tuple[str, ...], ...] = (
    ("year", "target_country", "stage"),
    ("year", "target_country"),
    ("year", "stage"),
    ("target_country", "stage"),
    ("year",),
)
MA_IMPUTATION_LEVELS: tuple[tuple[str, ...], ...] = (
    ("year", "target_country"),
    ("year",),
)


@dataclass(frozen=True)
class StudyConfig:
    """The parameters of one study run."""

    equity_types: tuple[str, ...] = EQUITY_ROUND_TYPES
    keywords: tuple[str, ...] = AI_KEYWORDS
    extract_from_year: int = 2013
    ledger_years: tuple[int, int] = (2015, 2019)
    large_deal_musd: float = 100.0
    security_codes: tuple[int, ...] = SECURITY_CODES
    secondary_recode: dict[str, str] = field(default_factory=lambda: dict(SECONDARY_TO_ISO))
    vc_levels: tuple[tuple[str, ...], ...] = VC_IMPUTATION_LEVELS
    ma_levels: tuple[tuple[str, ...], ...] = MA_IMPUTATION_LEVELS
    # Tolerance, in millions, below which two vendors' totals count as close.
    reconcile_tolerance_musd: float = 0.5


DEFAULT = StudyConfig()
