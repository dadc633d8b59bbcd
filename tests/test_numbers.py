"""Compare number formatting with Python's, which rounds a double's exact value half to even."""

import random

from pyspark.sql import functions as F

from haulkpi.functions.numbers import fixed_text, money_text
from tests.builders import frame, collect_sorted_rows


def test_doubles_of_any_magnitude_are_rounded_by_exact_value(spark):
    rng = random.Random(4)
    edge_cases = [
        80.25,
        6.125,
        10000.125,
        2.675,
        1.005,
        999.995,
        -0.25,
        1515151515151560.25,
    ]
    edge_cases += [1.2345678901234567e19, 2.0**62, -(2.0**63)]
    values = edge_cases + [
        rng.choice([1, -1]) * (rng.randrange(1, 10**digits) + rng.randrange(200) / 200)
        for digits in range(1, 38)
        for _ in range(300)
    ]
    value = F.col("value")
    formatted_df = frame(spark, "value double", zip(values)).select(
        value, fixed_text(value, 1), fixed_text(value, 2), money_text(value)
    )
    assert collect_sorted_rows(
        formatted_df.toDF("value", "tenths", "hundredths", "money")
    ) == [
        (value, f"{value:.1f}", f"{value:.2f}", f"${value:,.2f}")
        for value in sorted(values)
    ]
