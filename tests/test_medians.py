"""Exact medians against Python's, with brackets wide and narrow."""

import random
import statistics

from pyspark.sql import functions as F

from ordermart.operators.clean import exact_medians


def test_exact_medians(spark):
    rnd = random.Random(11)
    for n in (0, 1, 2, 5, 1000, 20001):
        a = [rnd.choice([None, rnd.gauss(0, 1e6), 7.0]) for _ in range(n)]
        b = [float(rnd.randint(0, 3)) for _ in range(n)]
        df = spark.createDataFrame(list(zip(a, b)), "a double, b double").repartition(7)
        want = [statistics.median(v) if v else None for v in ([x for x in a if x is not None], b)]
        for accuracy in (50, 10000):
            got = exact_medians(df, {"x": F.col("a"), "y": F.col("b")}, accuracy).first()
            assert list(got) == want, (n, accuracy)
