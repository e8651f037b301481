"""Person clusters and e-mail typo pairs against brute-force versions.

Names and addresses below are made up for the test.
"""

import itertools

from leadmend.operators.identity import deletion_keys, email_identity_clusters, near_duplicate_emails, one_edit_pairs

LEADS = [
    (1, "ana@x.test", None), (2, " ANA@x.test", 500), (3, "bob@x.test", 500), (4, "cy@x.test", 0),
    (5, "cy@x.test ", None), (6, None, 700), (7, "", 700), (8, "dora@y.test", None), (9, "   ", None),
    (10, "ann@x.test", None), (11, "anna@x.test", None), (12, "anna@y.test", None), (13, "éva@x.test", None),
    (14, "eva@x.test", None), (15, "a@b@x.test", None), (16, "nava@x.test", None), (17, "bbo@x.test", 900),
    (18, "@x.test", None), (19, "b@x.test", 900), (20, "zed@x.test", None),
]
SCHEMA = "lead_id bigint, email string, reference_id bigint"


def brute_clusters(rows):
    def keys(email, rid):
        out = set()
        if email is not None and email.strip(" ").lower():
            out.add(("e", email.strip(" ").lower()))
        if rid not in (None, 0):
            out.add(("r", rid))
        return out
    comp = {lid: {lid} for lid, _, _ in rows}
    for (a, ea, ra), (b, eb, rb) in itertools.combinations(rows, 2):
        if keys(ea, ra) & keys(eb, rb):
            merged = comp[a] | comp[b]
            for m in merged:
                comp[m] = merged
    return sorted((lid, min(comp[lid]), len(comp[lid])) for lid, _, _ in rows)


def edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def one_edit(a, b):
    """Exactly one insertion, deletion or substitution apart (linear check)."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i:] == b[i + 1:]


def brute_pairs(rows):
    norm = sorted({e.strip(" ").lower() for _, e, _ in rows if e is not None})
    by_domain = {}
    for e in norm:
        if e.count("@") == 1:
            local, domain = e.split("@")
            by_domain.setdefault(domain, []).append((e, local))
    out = set()
    for domain, items in by_domain.items():
        for (a, la), (b, lb) in itertools.combinations(items, 2):
            if one_edit(la, lb):
                out.add((min(a, b), max(a, b), domain))
    return out


def test_one_edit_agrees_with_edit_distance():
    words = ["", "a", "ab", "ba", "abc", "acb", "abcd", "xbc", "éva", "eva", "evva"]
    for a, b in itertools.product(words, repeat=2):
        assert one_edit(a, b) == (edit_distance(a, b) == 1)


def test_clusters_match_union_find(spark):
    lead = spark.createDataFrame(LEADS, SCHEMA)
    got = sorted(tuple(r) for r in email_identity_clusters(lead).collect())
    assert got == brute_clusters(LEADS)
    by_id = {r[0]: r for r in got}
    assert by_id[3][1] == 1 and by_id[3][2] == 3
    assert by_id[7][1] == 6
    assert by_id[9] == (9, 9, 1)


def test_near_duplicates_match_pairwise_distance(spark):
    lead = spark.createDataFrame(LEADS, SCHEMA)
    got = {tuple(r) for r in near_duplicate_emails(lead).collect()}
    want = brute_pairs(LEADS)
    assert got == want
    assert ("ann@x.test", "anna@x.test", "x.test") in got
    assert ("eva@x.test", "éva@x.test", "x.test") in got
    assert ("b@x.test", "bbo@x.test", "x.test") not in got


def test_near_duplicates_on_lead_table(spark, data_dir):
    lead = spark.read.parquet(f"{data_dir}/odd/lead_records.parquet")
    rows = [tuple(r) for r in lead.select("lead_id", "email", "reference_id").collect()]
    got = {tuple(r) for r in near_duplicate_emails(lead).collect()}
    assert got == brute_pairs(rows)


def test_one_edit_pairs_on_dense_short_strings(spark):
    """Every string up to length 4 over two letters, plus some with a third: repeats, swaps, equal letters."""
    words = {"".join(p) for n in range(5) for p in itertools.product("ab", repeat=n)}
    words |= {"abc", "acb", "bca", "cab", "aac", "caa", "c"}
    rows = [(i, f"{w}@d.test", None) for i, w in enumerate(sorted(words))]
    lead = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in near_duplicate_emails(lead).collect()}
    want = {(min(a, b), max(a, b), "d.test")
            for (_, a, _), (_, b, _) in itertools.combinations(rows, 2)
            if edit_distance(a.split("@")[0], b.split("@")[0]) == 1}
    assert got == want


def test_one_edit_pairs_count_characters_not_bytes(spark):
    """Accented letters and a character outside the basic plane count as one edit each."""
    locals_ = ["eva", "éva", "évaa", "ëva", "e😀va", "😀", "😀😀", "a😀", "😀a", "ab", "ba"]
    rows = [(i, f"{w}@d.test", None) for i, w in enumerate(locals_)]
    lead = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in near_duplicate_emails(lead).collect()}
    want = {(min(a, b), max(a, b), "d.test")
            for (_, a, _), (_, b, _) in itertools.combinations(rows, 2)
            if edit_distance(a.split("@")[0], b.split("@")[0]) == 1}
    assert got == want
    assert ("eva@d.test", "éva@d.test", "d.test") in got


def test_one_edit_pairs_at_every_place_of_long_local_parts(spark):
    """One and two edits anywhere in local parts of 9 to 13 characters, with runs of equal letters."""
    base = "aabcdefghhij"
    once = {base[:i] + new + base[i + cut:] for i in range(len(base) + 1) for new in ("", "a", "x") for cut in (0, 1)}
    twice = {w[:-2] + w[-1:] + w[-2:-1] for w in once} | {"x" + w[:-1] for w in once}
    rows = [(i, f"{w}@{d}.test", None) for i, (w, d) in enumerate(itertools.product(sorted(once | twice), "de"))]
    got = [tuple(r) for r in near_duplicate_emails(spark.createDataFrame(rows + rows[:9], SCHEMA)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_pairs(rows)


def test_variants_are_made_where_they_meet(spark):
    """Every e-mail has more variants than characters, so no exchange may carry them."""
    lead = spark.createDataFrame(LEADS, SCHEMA)
    plan = near_duplicate_emails(lead)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert exchanges and not [line for line in exchanges if "variant" in line]


def test_one_edit_pairs_of_odd_values(spark):
    """A value without '@' is all domain; NULL has no pairs."""
    emails = spark.createDataFrame([("abc",), ("@abc",), ("x@abc",), ("",), (None,), ("a@b@abc",), ("a@@abc",)], "email string")
    got = {tuple(r) for r in one_edit_pairs(deletion_keys(emails)).collect()}
    pairs = {("abc", "@abc"), ("abc", "x@abc"), ("@abc", "x@abc"), ("a@b@abc", "a@@abc")}
    assert got == pairs | {(b, a) for a, b in pairs}
