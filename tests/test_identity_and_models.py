"""Customer identity clusters against a brute-force union-find, and the three models on inputs
whose answer is known."""

import datetime as dt
import random
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ordermart.operators.clean import normalize_headers, type_raw_columns
from ordermart.operators.forecast import forecast_daily_revenue
from ordermart.operators.identity import customer_identity_clusters
from ordermart.operators.risk import line_features, train_return_risk
from ordermart.operators.segments import customer_segments, rfm_measures
from ordermart.sources.tables import read_order_lines


def _brute_clusters(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, email in pairs:
        a, b = find(("id", cid)), find(("email", email))
        if a != b:
            parent[a] = b
    groups = {}
    for cid, _ in pairs:
        groups.setdefault(find(("id", cid)), set()).add(cid)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_identity_clusters_match_union_find(spark, odd):
    typed = type_raw_columns(normalize_headers(read_order_lines(spark, odd)))
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(typed).collect()}
    pairs = set()
    for r in typed.select("customer_id", "customer_email").collect():
        cid, email = (r.customer_id or "").strip(), (r.customer_email or "").strip().lower()
        if cid and email:
            pairs.add((cid, email))
    assert got == _brute_clusters(sorted(pairs))


def test_identity_chain_links_through_shared_addresses(spark):
    # Made-up IDs and addresses: A-B share x, B-C share y, D alone; case of the address is ignored.
    rows = [("A", "x@e"), ("B", "X@e "), ("B", "y@e"), ("C", "y@e"), ("D", "z@e"), ("E", " "), (None, "x@e")]
    typed = spark.createDataFrame(rows, "customer_id string, customer_email string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(typed).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


def test_identity_chain_needs_few_rounds(spark):
    # A made-up chain: each of 1,000 IDs shares an address with the next one.
    rows = [(f"C{i:04d}", f"a{i + k}@e") for i in range(1000) for k in (0, 1)]
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = len(list(folder.iterdir()))
    found = customer_identity_clusters(spark.createDataFrame(rows, "customer_id string, customer_email string")).collect()
    assert {(r.cluster_id, r.cluster_size) for r in found} == {("C0000", 1000)} and len(found) == 1000
    assert len(list(folder.iterdir())) - before <= 14


def test_segments_follow_rules(spark):
    # Made-up sales: customer c<i> buys i orders, the last one i days before the end.
    rows = []
    end = dt.date(2024, 1, 31)
    for i in range(1, 21):
        for j in range(i):
            rows.append((f"o{i}-{j}", f"c{i:02d}", end - dt.timedelta(days=40 - 2 * i + j), 1, 10.0 * i))
    rows.append(("u1", "Unknown", end, 1, 5.0))
    fact = spark.createDataFrame(rows, "order_id string, customer_id string, date_key date, quantity int, total_revenue double")
    seg = {r.customer_id: r for r in customer_segments(fact).collect()}
    assert "Unknown" not in seg and len(seg) == 20
    assert seg["c20"].segment == "Champions" and seg["c01"].segment == "Lost"
    assert all(1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 for r in seg.values())
    customers = spark.createDataFrame([("c01",), ("idle",), ("idle",), ("Unknown",)], "customer_id string")
    idle = [r for r in customer_segments(fact, customers).collect() if r.segment == "No purchase"]
    assert [(r.customer_id, r.frequency) for r in idle] == [("idle", None)]
    measures = {r.customer_id: r for r in rfm_measures(fact).collect()}
    assert measures["c05"].frequency == 5 and measures["c05"].monetary == 250.0


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    start = dt.date(2023, 1, 2)
    rows = []
    for t in range(140):
        d = start + dt.timedelta(days=t)
        rows.append((f"o{t}", d, 100.0 + 2.0 * t + (50.0 if d.weekday() == 5 else 0.0)))
    fact = spark.createDataFrame(rows, "order_id string, date_key date, total_revenue double")
    fc = forecast_daily_revenue(fact, horizon=14).collect()
    assert len(fc) == 14 and fc[0].date_key == start + dt.timedelta(days=140)
    for r in fc:
        t = (r.date_key - start).days
        expected = 100.0 + 2.0 * t + (50.0 if r.date_key.weekday() == 5 else 0.0)
        assert abs(r.forecast_revenue - expected) < 1e-6


def test_risk_model_learns_a_planted_signal(spark):
    # The pipelines record observations in the session; the model must still train after that.
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    # Made-up lines: paying by "voucher" makes a cancellation likely, other methods rarely.
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        pay = rnd.choice(["voucher", "card", "cash"])
        bad = rnd.random() < (0.7 if pay == "voucher" else 0.05)
        rows.append((f"o{i}", f"p{i % 7}", f"c{i % 50}", dt.date(2024, 1, 1), 1, 10.0, 0.0, pay, "Cancelled" if bad else "Delivered"))
    fact = spark.createDataFrame(
        rows,
        "order_id string, product_id string, customer_id string, date_key date, quantity int, unit_price double, "
        "discount double, payment_method string, order_status string",
    )
    products = spark.createDataFrame([(f"p{i}", "Home") for i in range(7)], "product_id string, category string")
    customers = spark.createDataFrame(
        [(f"c{i}", "Other", 30.0, "ES") for i in range(50)],
        "customer_id string, customer_gender string, customer_age double, country string",
    )
    model, auc = train_return_risk(line_features(fact, products, customers))
    assert auc > 0.8
