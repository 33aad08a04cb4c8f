import random

from pyspark.sql import functions as F

from slotwise.operators.contacts import customer_identity_groups
from slotwise.plans.components import connected_components


def test_components_match_a_walk(spark):
    chance = random.Random(3)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(220)] + [(5, 5), (None, 1), (7, None)]
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(near):
        todo = [] if start in want else [start]
        while todo:
            node = todo.pop()
            if node not in want:
                want[node] = start
                todo += near[node]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chain_of_customers_is_one_group(spark):
    ids = [*range(2, 201), 1]
    # Invented contacts: each shares a phone with the one before and an e-mail with the one after.
    rows = [(i, f"{1000 + at // 2}", f"m{(at + 1) // 2}@example.com") for at, i in enumerate(ids)]
    customers = spark.createDataFrame(rows, "id long, phone string, email string").withColumn("name", F.lit("x"))
    groups = customer_identity_groups(customers).collect()
    assert len(groups) == 200 and {(r["group_id"], r["group_size"]) for r in groups} == {(1, 200)}
