"""Owner groups and letter-group look-ups against direct computations."""

from __future__ import annotations

import os
import random
import re

from leadspark.operators import owners as O
from leadspark.operators import services as S
from leadspark.operators.components import linked_groups
from leadspark.sources.tables import Tables


def roots(links) -> dict:
    """Smallest node of each node's group."""
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {x: top(x) for x in list(up)}


def test_linked_groups_of_chains_stars_and_rings(spark):
    rng = random.Random(5)
    chain = list(range(100, 400))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1000, n) for n in range(1001, 1200)] + [(5, 6), (6, 7), (7, 5), (8, 8), (6, 5)]
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    got = {r.node: r.root for r in linked_groups(spark.createDataFrame(links, "node long, other long")).collect()}
    assert got == {x: root for x, root in roots(links).items() if x != root}
    assert linked_groups(spark.createDataFrame([], "node long, other long")).count() == 0


def test_owner_groups_match_brute_force(spark, data_root):
    for folder in ("sf0.001", "odd"):
        leads = Tables(spark, os.path.join(data_root, folder)).leads
        links, seen = [], {}
        squeeze = lambda x: re.sub(r"\s+", " ", x or "").strip().lower()
        for r in leads.select(*O.KEY, "phone1", "phone2", "email_address", "owner_full_name", "mail_street_address",
                              O.X.zip5("mail_zip_code").alias("zip")).collect():
            lead = (r.file_id, r.line_no)
            values = [("phone", d) for p in (r.phone1, r.phone2) if len(d := re.sub("[^0-9]", "", p or "")) == 10]
            values += [("mail", m)] if (m := (r.email_address or "").strip().lower()) else []
            name, street = squeeze(r.owner_full_name), squeeze(r.mail_street_address)
            values += [(name, street, r.zip)] if name and street and r.zip else []
            links += [(lead, lead)] + [(lead, seen.setdefault(v, lead)) for v in values]
        want = roots(links)
        sizes = {}
        for root in want.values():
            sizes[root] = sizes.get(root, 0) + 1
        got = O.owner_identity_groups(leads).collect()
        assert len(got) == len(want)
        assert {(r.file_id, r.line_no): (r.owner_file_id, r.owner_line_no, r.leads) for r in got} == \
            {x: (*root, sizes[root]) for x, root in want.items()}


def test_names_within_longer_names(spark):
    companies = [("THE SMITH TRUST (OF OHIO)", "b3"), ("SMITH TRUST", "b4"), ("SMITH TRUST", "b2"), ("INC", "b1"), ("", "b0"),
                 ("AAAAAAAAAAAAA INC", "b5")]
    owners = ["SMITH TRUST", "TRUST", "INC", "SMITH TRUSTS", "AAAAAAAAAA", "ITH", "SMITH  TRUST"]
    found = S.names_within(spark.createDataFrame([(o,) for o in owners], "owner string"),
                           spark.createDataFrame(companies, "company string, business_id string"))
    want = {o: min(i for c, i in companies if o in c) for o in owners if any(o in c for c, _ in companies)}
    assert {r.owner: r.business_id for r in found.collect()} == want
