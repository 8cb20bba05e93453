"""Business configuration: eligibility rules, candidate filters, pricing thresholds and tiers.

Every value here is a default that callers may replace. Rules and thresholds are frozen
dataclasses so a job's configuration can be logged, compared and reused safely.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Stock statuses that count as sellable, compared exactly (a lower-case 'd' is not sellable).
SELLABLE_STATUSES: tuple[str, ...] = ("D", "F", "P", "Q", "L")

# Default snapshot day of the eligibility report.
DEFAULT_DAY = "2018-12-10"

# Zero-padded widths of the code columns.
CODE_WIDTHS: dict[str, int] = {
    "division_nbr": 3,
    "line_nbr": 2,
    "subline_nbr": 2,
    "class_nbr": 3,
    "item_nbr": 5,
    "sku_nbr": 3,
    "store_nbr": 7,
    "transaction_nbr": 4,
}


@dataclass(frozen=True)
class CategoryRule:
    """One eligibility rule: every given test must hold (AND); ``None`` means "any value".

    ``min_price`` compares ``current_sell_price_amt`` as stored; ``strict`` turns ``>=`` into ``>``.
    A rule without a price test also accepts a NULL price.
    """

    number: int
    division: str
    lines: tuple[str, ...] | None = None
    sublines: tuple[str, ...] | None = None
    classes: tuple[str, ...] | None = None
    min_price: float | None = None
    strict: bool = False


def _rules(extra_009_lines: tuple[str, ...]) -> tuple[CategoryRule, ...]:
    """The 25 category rules. Variant A adds lines 45 and 88 to the five division 009 rules."""
    x = extra_009_lines
    classes_005_040 = ("005", "010", "015", "020", "025", "030", "035", "040")
    return (
        CategoryRule(1, "009", ("24", "25", "33") + x, None, None, 100),
        CategoryRule(2, "009", ("44",) + x, ("25",), classes_005_040, 150),
        CategoryRule(3, "009", ("49",) + x, ("02", "15", "18", "20", "25", "28", "30", "40"), None, 90),
        CategoryRule(4, "009", ("51",) + x, ("80", "85", "90", "91", "94"), None, 100),
        CategoryRule(5, "009", ("52",) + x, ("05",), None, 100),
        CategoryRule(6, "020", ("01", "08", "32", "34", "40"), None, None, 19),
        CategoryRule(7, "020", ("42",), ("05", "25", "30"), None, 19),
        CategoryRule(8, "022", ("09", "15", "20", "21", "22", "25", "28", "41"), None, None, 30),
        CategoryRule(9, "022", ("35",), ("15",), None, 30),
        CategoryRule(10, "025", ("14", "19")),
        CategoryRule(11, "026", ("01", "02", "04"), None, None, 30),
        CategoryRule(12, "026", ("03",), ("15",), None, 30),
        CategoryRule(13, "028", ("36",), ("20", "36"), None, 100),
        CategoryRule(14, "046", ("01", "02", "04", "05", "51"), None, None, 60),
        CategoryRule(15, "052", ("13", "76", "80"), None, None, 100),
        CategoryRule(16, "057", ("01", "04", "06"), None, None, 100),
        CategoryRule(17, "057", ("09",), ("20",), None, 40),
        CategoryRule(18, "057", ("17",), ("05", "10", "15"), None, 40),
        CategoryRule(19, "057", ("32",), ("25", "30"), None, 40),
        CategoryRule(20, "071", ("22", "23", "24", "25", "44", "45", "46", "47", "48", "81", "92"), None, None, 100),
        CategoryRule(21, "071", ("28",), None, None, 40),
        CategoryRule(22, "082", ("20", "30", "35", "40"), None, None, 100),
        CategoryRule(23, "006", ("06", "07", "08", "10", "41", "42", "43", "64", "75"), None, None, 100),
        CategoryRule(24, "025"),
        CategoryRule(25, "042", ("03", "15"), None, None, 50, strict=True),
    )


# Variant A: the wider rule set, with lines 45 and 88 added to the division 009 rules.
RULES_VARIANT_A: tuple[CategoryRule, ...] = _rules(("45", "88"))
# Variant B: the same rules without the extra division 009 lines.
RULES_VARIANT_B: tuple[CategoryRule, ...] = _rules(())


# Retailer price columns of the market feed, in feed order.
MARKET_COMPETITORS: tuple[str, ...] = (
    "abt_electronics_us_price",
    "amazon_marketplace_us_price",
    "amazon_us_price",
    "ashley_furniture",
    "bestbuy_us_price",
    "costco_us_price",
    "home_depot_us_price",
    "jc_penney_us_price",
    "lowes_us_price",
    "menards_us_price",
    "sears_us_price",
)

# The ten retailer prices carried into the decision table (all but ashley_furniture).
DECISION_COMPETITORS: tuple[str, ...] = tuple(c for c in MARKET_COMPETITORS if c != "ashley_furniture")


@dataclass(frozen=True)
class PriceTier:
    """A pricing tier: when its test holds, the new price is ``m * factor - offset``.

    ``groups`` restricts the store group, ``divisions`` the division, ``max_market`` / ``min_market``
    bound the market price (inclusive unless ``max_exclusive``), ``needs_market_ok`` requires
    ``outlier4 = 0``. ``None`` means no test. A tier with no test at all is the catch-all.
    """

    number: int
    factor: float = 1.0
    offset: float = 0.0
    groups: tuple[str, ...] | None = None
    divisions: tuple[str, ...] | None = None
    min_market: float | None = None
    max_market: float | None = None
    max_exclusive: bool = False
    needs_market_ok: bool = False


@dataclass(frozen=True)
class PricingConfig:
    """Candidate filters, doubtful-price thresholds, tiers and report filters of a pricing run."""

    # Candidate units.
    active_flag: str = "1"
    unit_type: str = "4"
    sku: str = "991"
    divisions: tuple[str, ...] = ("022", "025", "026", "046")
    excluded_cadence: str = "0"
    description_exclusion: str = "ped"
    # Manager specials that remove units.
    special_approval: str = "Y"
    special_year: str = "2018"
    # Doubtful market price (outlier) thresholds.
    tiny_market: float = 10.0
    low_market: float = 30.0
    low_market_price_floor: float = 100.0
    scale_market: float = 100.0
    scale_current: float = 1000.0
    gap_market_ceiling: float = 400.0
    gap_ratio_limit: float = 0.5
    cheaper_margin: float = 0.1
    absolute_gap_limit: float = 900.0
    # Tiers, tried in order; the last is the catch-all.
    tiers: tuple[PriceTier, ...] = field(
        default_factory=lambda: (
            PriceTier(1, factor=0.9, groups=("1", "2"), divisions=("022", "026", "046"), needs_market_ok=True),
            PriceTier(2, factor=0.9, groups=("test",), max_market=1000.0, max_exclusive=True),
            PriceTier(3, offset=100.0, groups=("test",), min_market=1000.0, max_market=2000.0),
            PriceTier(4, offset=200.0),
        )
    )
    # Report filters.
    report_groups: tuple[str, ...] = ("1", "2", "test")
    min_loss: float = 5.0
    recommend_yes: str = "Y"
    recommend_no: str = "N"


DEFAULT_PRICING = PricingConfig()
