"""The single-pass rank plan against a brute-force classification of random small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from areatiers.config import COUNT_COLUMNS, SCOPE_CODES, TIERS
from areatiers.operators.counts import model_tier_matrix

IDS = st.sampled_from(["a", "b", "c", "d", " a", None])
GEOIDS = st.sampled_from(["010010201001000", "010010201001001", "110010001001000", "0100", None])
POWERS = st.one_of(st.none(), st.sampled_from([-1, 49, 50, 99, 100, 199, 200, 999, 1000, 5000]))

CUSTOMER = st.tuples(IDS, GEOIDS)
PRODUCT = st.tuples(IDS, st.one_of(st.none(), st.sampled_from([1, 2, 3, 4, 8])), POWERS, POWERS,
                    st.one_of(st.none(), st.sampled_from([0, 1, 2])))


def _passes(p, hi, lo):
    _, _, mx, mn, tier = p
    return tier == 1 and mx is not None and mn is not None and mx >= hi and mn >= lo


def brute_force(customers, products):
    out = {}
    for cid, geoid in customers:
        area = None if geoid is None else geoid[:5]
        row = out.setdefault(area, {c: 0 for c in COUNT_COLUMNS})
        if cid is None:
            continue
        row["TotalCustomers"] += 1
        for scope, code in SCOPE_CODES.items():
            mine = [p for p in products if p[0] == cid and (code is None or p[1] == code)]
            if any(_passes(p, 1000, 200) for p in mine):
                tier = 2
            elif any(_passes(p, 100, 50) for p in mine):
                tier = 1
            else:
                tier = 0
            row[f"{TIERS[tier]}Customers{'' if scope == 'All' else scope}"] += 1
    return {a: tuple(v[c] for c in COUNT_COLUMNS) for a, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CUSTOMER, max_size=8), st.lists(PRODUCT, max_size=10))
def test_rank_plan_equals_brute_force(spark, customers, products):
    cdf = spark.createDataFrame(customers, "customer_id string, GEOID string")
    pdf = spark.createDataFrame(products, "customer_id string, product_model int, product_max_power int, "
                                          "product_min_power int, product_tier int")
    got = {r["area"]: tuple(r[c] for c in COUNT_COLUMNS)
           for r in model_tier_matrix(cdf, pdf, "Counties").collect()}
    assert got == brute_force(customers, products)
