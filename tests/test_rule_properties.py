"""The eligibility rule filter against a plain Python evaluation of the same rules, on random rows
(codes from the rules plus near misses, prices on and around the floors, and NULLs)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfscope.config import RULES_VARIANT_A, RULES_VARIANT_B
from shelfscope.operators import eligibility as elig

DIVISIONS = sorted({r.division for r in RULES_VARIANT_A} | {"099"})
LINES = sorted({x for r in RULES_VARIANT_A for x in (r.lines or ())} | {"99"})
SUBLINES = sorted({x for r in RULES_VARIANT_A for x in (r.sublines or ())} | {"99"})
CLASSES = sorted({x for r in RULES_VARIANT_A for x in (r.classes or ())} | {"999"})
PRICES = sorted({float(r.min_price) for r in RULES_VARIANT_A if r.min_price is not None})
PRICE_VALUES = [p + d for p in PRICES for d in (-0.01, 0.0, 0.01)] + [0.0]

row = st.tuples(
    st.sampled_from(DIVISIONS),
    st.one_of(st.none(), st.sampled_from(LINES)),
    st.one_of(st.none(), st.sampled_from(SUBLINES)),
    st.one_of(st.none(), st.sampled_from(CLASSES)),
    st.one_of(st.none(), st.sampled_from(PRICE_VALUES)),
)


def matches(rule, division, line, subline, cls, price):
    """Three-valued AND of one rule's tests: True, False or None (unknown)."""
    results = [division == rule.division]
    for values, value in ((rule.lines, line), (rule.sublines, subline), (rule.classes, cls)):
        if values is not None:
            results.append(None if value is None else value in values)
    if rule.min_price is not None:
        results.append(None if price is None else (price > rule.min_price if rule.strict else price >= rule.min_price))
    if any(r is False for r in results):
        return False
    return None if any(r is None for r in results) else True


def kept(rules, values):
    return any(matches(r, *values) is True for r in rules)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_rule_filter_matches_plain_evaluation(spark, rows):
    schema = "division_nbr string, line_nbr string, subline_nbr string, class_nbr string, current_sell_price_amt double"
    numbered = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(numbered, "i int, " + schema)
    for rules in (RULES_VARIANT_A, RULES_VARIANT_B):
        got = {r["i"] for r in elig.category_rule_filter(df, rules).collect()}
        want = {i for i, *values in numbered if kept(rules, values)}
        assert got == want
        flagged = {r["i"]: (r["first_rule"], r["rule_count"]) for r in elig.rule_flags(df, rules).collect()}
        for i, *values in numbered:
            hits = [r.number for r in rules if matches(r, *values) is True]
            assert flagged[i] == ((min(hits) if hits else None), len(hits))
