"""Double rendering against the shortest round-trip digits computed in Python."""

import random
from decimal import Decimal

import pytest

from firstseen.functions.paths import java_double_text


def java_style(x: float) -> str:
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign, digits, exponent = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    exp = exponent + len("".join(map(str, Decimal(repr(x)).as_tuple()[1]))) - 1
    out = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole = digits[: exp + 1].ljust(exp + 1, "0")
            frac = digits[exp + 1:] or "0"
            return out + whole + "." + frac
        return out + "0." + "0" * (-exp - 1) + digits
    return out + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)


CASES = [1.5, 100.0, 12345678.5, 0.0001, 1e-3, 9999999.5, 1e7, 2.82879384806159e17, 1e23, 0.1, -2.5,
         1.0, 123456.789, 5e-324, 1.7976931348623157e308, 0.30000000000000004, 4.35, 2e-3]


@pytest.fixture(scope="module")
def values():
    rnd = random.Random(11)
    extra = [rnd.uniform(-1, 1) * 10 ** rnd.randint(-12, 25) for _ in range(300)]
    extra += [round(rnd.uniform(0, 1000), rnd.randint(0, 6)) for _ in range(200)]
    return CASES + extra


def test_java_double_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(java_double_text("d")).collect()]
    expected = [java_style(v) for v in values]
    bad = [(v, g, e) for v, g, e in zip(values, got, expected) if g != e]
    assert not bad, bad[:10]
